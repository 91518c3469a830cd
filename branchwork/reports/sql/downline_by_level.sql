SELECT *, (sum(level_sales) OVER (PARTITION BY owner ORDER BY depth_gap))::DECIMAL(28, 2) AS running_sales
FROM (
    SELECT owner, depth_gap, count(*) AS members, count(*) FILTER (vta_personal <> 0) AS active_members,
           coalesce(sum(vta_personal), 0)::DECIMAL(28, 2) AS level_sales
    FROM ({placed_below})
    WHERE depth_gap BETWEEN 1 AND 7
    GROUP BY ALL
)
