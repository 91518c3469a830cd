WITH below AS ({placed_below}),
paid AS (
    SELECT owner, child, max(generation) AS ledger_generation
    FROM ({generation_pairs})
    JOIN below USING (owner, child)
    GROUP BY ALL
),
at_or_above AS (SELECT owner AS middle, child FROM below UNION SELECT child, child FROM below),
counted AS (
    SELECT p.owner, p.child, ledger_generation, count(l.child)::INTEGER AS tree_generation
    FROM paid p
    JOIN at_or_above m ON m.child = p.child
    LEFT JOIN below l ON l.owner = p.owner AND l.child = m.middle AND l.child_rank > 1
    GROUP BY ALL
)
SELECT * FROM counted WHERE ledger_generation <> tree_generation
