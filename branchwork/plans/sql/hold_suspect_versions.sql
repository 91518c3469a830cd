WITH new_rows AS (
    SELECT 'family' AS bridge, owner, child FROM ({family_pairs})
    UNION ALL
    SELECT 'groups', owner, child FROM ({latest_period_groups})
    UNION ALL
    SELECT 'recruits', owner, child FROM ({sponsor_edges})
    UNION ALL
    SELECT 'descendants', owner, child FROM ({leader_descendants})
),
stored AS ({stacked_bridges}),
live_rows AS (SELECT bridge, owner, child FROM stored WHERE status = 1),
compared AS (
    SELECT name AS bridge,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM live_rows) WHERE bridge = name) AS live_pairs,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM new_rows) WHERE bridge = name) AS new_pairs,
           (SELECT count(*) FROM (FROM live_rows EXCEPT FROM new_rows) WHERE bridge = name) AS lost_pairs,
           (SELECT count(*) FROM (FROM new_rows EXCEPT FROM live_rows) WHERE bridge = name) AS gained_pairs,
           (SELECT count(*) FROM live_rows WHERE bridge = name) AS if_held,
           (SELECT count(*) FROM new_rows WHERE bridge = name)
               + (SELECT count(*) FROM stored WHERE bridge = name AND coalesce(status, -1) < 0) AS if_published
    FROM (VALUES ('family'), ('groups'), ('recruits'), ('descendants')) bridges(name)
)
SELECT * EXCLUDE (if_held, if_published),
       if(100 * lost_pairs > 20 * live_pairs, 'held', 'published') AS outcome,
       if(outcome = 'held', if_held, if_published) AS live_rows
FROM compared
