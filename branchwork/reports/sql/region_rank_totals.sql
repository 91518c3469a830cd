SELECT grouping(region) = 1 AS all_regions, grouping(nivel) = 1 AS all_ranks, region, nivel,
       count(*) AS members,
       count(*) FILTER (vta_personal <> 0) AS active_members,
       count(*) FILTER (nivel > nivel_ant) AS promoted,
       count(*) FILTER (nivel < nivel_ant) AS demoted,
       coalesce(sum(vta_personal), 0)::DECIMAL(28, 2) AS personal_sales
FROM ({select_version})
GROUP BY CUBE (region, nivel)
HAVING count(*) > 0
