SELECT * EXCLUDE (has_previous)
         REPLACE (CASE WHEN has_previous AND status > 1 THEN status - 1 ELSE status END AS status)
FROM (SELECT *, bool_or(status = 2) OVER (PARTITION BY bridge) AS has_previous FROM ({stacked_bridges})) stored
WHERE (has_previous AND stored.status = 1) IS NOT TRUE
