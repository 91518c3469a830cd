WITH postings (table_name, periodo, amount, registrado) AS (
    SELECT 'app_ventahistorica', periodo, puntos, registrado FROM app_ventahistorica
    UNION ALL
    SELECT 'comisiondetallenuevo', periodo, importe, registrado FROM comisiondetallenuevo
),
timed AS (
    SELECT *, registrado::DATE - period_end_date - period_process_gap AS days_late
    FROM postings
    JOIN calendario USING (periodo)
)
SELECT table_name, periodo, count(*) AS row_count, count(*) - count(registrado) AS undated_rows,
       count(*) FILTER (days_late > 0) AS late_rows,
       coalesce(sum(amount) FILTER (days_late > 0), 0)::DECIMAL(28, 2) AS late_amount,
       greatest(max(days_late), 0)::INTEGER AS max_days_late
FROM timed
GROUP BY ALL
