WITH below AS ({placed_below}),
heads AS (SELECT * FROM below WHERE child_rank >= owner_rank),
nested AS (SELECT h.owner, b.child FROM heads h JOIN below b ON b.owner = h.child)
SELECT h.owner, h.child AS head, h.depth_gap, downline_size + 1 AS leg_size,
       (downline_sales + coalesce(h.vta_personal, 0))::DECIMAL(28, 2) AS leg_sales
FROM heads h
JOIN ({downline_totals}) ON clave = h.child
WHERE NOT EXISTS (SELECT 1 FROM nested n WHERE n.owner = h.owner AND n.child = h.child)
