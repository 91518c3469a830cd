SELECT owner, child, ({latest_period}) AS periodo, count(*) AS row_count
FROM ({latest_period_groups})
GROUP BY owner, child
