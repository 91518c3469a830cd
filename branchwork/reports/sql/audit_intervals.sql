WITH placed AS (SELECT * FROM clientes WHERE armadonum > 0),
crossed AS (
    SELECT unnest([x.clave, y.clave]) AS clave
    FROM placed x
    JOIN placed y ON x.armadoini < y.armadoini AND y.armadoini <= x.armadofin
    WHERE x.armadofin::HUGEINT - y.armadofin < 0
)
SELECT clave,
       CASE WHEN armadoini IS NULL OR armadofin IS NULL THEN 'no_interval'
            WHEN armadoini > armadofin THEN 'inverted' ELSE 'outside_own' END AS problem,
       0::BIGINT AS other_rows
FROM placed
WHERE (armadonum BETWEEN armadoini AND armadofin) IS NOT TRUE
UNION ALL
SELECT x.clave, 'shared_position', count(*)
FROM placed x
JOIN placed y ON x.armadonum = y.armadonum AND x.clave <> y.clave
GROUP BY x.clave
UNION ALL
SELECT clave, 'crossing', count(*) FROM crossed GROUP BY clave
