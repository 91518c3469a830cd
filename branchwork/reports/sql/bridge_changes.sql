WITH pairs AS (
    SELECT DISTINCT bridge, owner, child, status, [nivel_ant, upline, generation] AS payload FROM ({stacked_bridges})
),
live AS (SELECT * FROM pairs WHERE status = 1),
previous AS (SELECT * FROM pairs WHERE status = 2)
SELECT coalesce(l.bridge, p.bridge) AS bridge, coalesce(l.owner, p.owner) AS owner, coalesce(l.child, p.child) AS child,
       CASE WHEN p.status IS NULL THEN 'added' WHEN l.status IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM live l
FULL JOIN previous p ON l.bridge = p.bridge AND l.owner IS NOT DISTINCT FROM p.owner AND l.child = p.child
WHERE l.payload IS DISTINCT FROM p.payload
