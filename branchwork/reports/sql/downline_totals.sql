SELECT clave, count(child) AS downline_size,
       count(*) FILTER (b.vta_personal <> 0) AS active_members,
       count(*) FILTER (b.nivel >= 2) AS leaders,
       coalesce(sum(b.vta_personal), 0)::DECIMAL(28, 2) AS downline_sales,
       max(depth_gap) AS levels_deep
FROM ({placed_members})
LEFT JOIN ({placed_below}) b ON owner = clave
GROUP BY clave
