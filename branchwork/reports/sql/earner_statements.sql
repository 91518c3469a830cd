SELECT *,
       (sum(total_amount) OVER (PARTITION BY destino, periodo // 100 ORDER BY periodo))::DECIMAL(28, 2) AS year_to_date,
       rank() OVER (PARTITION BY periodo ORDER BY total_amount DESC) AS place
FROM (
    SELECT destino, periodo,
           coalesce(sum(importe) FILTER (generation = 1), 0)::DECIMAL(28, 2) AS generation_1,
           coalesce(sum(importe) FILTER (generation = 2), 0)::DECIMAL(28, 2) AS generation_2,
           coalesce(sum(importe) FILTER (generation = 3), 0)::DECIMAL(28, 2) AS generation_3,
           coalesce(sum(importe) FILTER (generation IS NULL), 0)::DECIMAL(28, 2) AS other_amount,
           coalesce(sum(importe), 0)::DECIMAL(28, 2) AS total_amount
    FROM (SELECT DISTINCT * FROM ({coded_ledger}))
    WHERE destino IS NOT NULL AND periodo IS NOT NULL
    GROUP BY ALL
)
