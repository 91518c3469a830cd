WITH stays AS (SELECT DISTINCT clave, grupo, periodo, ordinal FROM ({dated_history}) WHERE grupo IS NOT NULL),
starts AS (
    SELECT * FROM stays s ANTI JOIN stays o ON o.clave = s.clave AND o.grupo = s.grupo AND o.ordinal = s.ordinal - 1
),
ends AS (
    SELECT * FROM stays s ANTI JOIN stays o ON o.clave = s.clave AND o.grupo = s.grupo AND o.ordinal = s.ordinal + 1
)
SELECT s.clave, s.grupo, s.periodo AS first_period, min(e.periodo) AS last_period,
       min(e.ordinal - s.ordinal + 1)::INTEGER AS period_count,
       min(e.periodo) = (SELECT max(periodo) FROM stays) AS is_open
FROM starts s
JOIN ends e ON e.clave = s.clave AND e.grupo = s.grupo AND e.ordinal >= s.ordinal
GROUP BY s.clave, s.grupo, s.periodo
