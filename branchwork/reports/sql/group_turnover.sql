WITH periods AS (SELECT periodo, row_number() OVER (ORDER BY periodo) AS ordinal FROM calendario),
lists AS (
    SELECT clave, ordinal, list(DISTINCT grupo) AS groups FROM ({dated_history}) WHERE grupo IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT coalesce(n.ordinal, b.ordinal + 1) AS ordinal,
           coalesce(n.groups, []) AS present, coalesce(b.groups, []) AS past
    FROM lists n
    FULL JOIN lists b ON b.clave = n.clave AND b.ordinal + 1 = n.ordinal
),
concerned AS (SELECT *, unnest(list_distinct(present || past)) AS grupo FROM moves)
SELECT grupo, periodo,
       count(*) FILTER (list_contains(present, grupo)) AS members,
       count(*) FILTER (list_contains(present, grupo) AND list_contains(past, grupo)) AS stayed,
       count(*) FILTER (NOT list_contains(past, grupo) AND len(past) > 0) AS moved_in,
       count(*) FILTER (len(past) = 0) AS entered,
       count(*) FILTER (NOT list_contains(present, grupo) AND len(present) > 0) AS moved_out,
       count(*) FILTER (len(present) = 0) AS lapsed
FROM concerned
JOIN periods USING (ordinal)
WHERE ordinal <= (SELECT max(ordinal) FROM lists)
GROUP BY ALL
