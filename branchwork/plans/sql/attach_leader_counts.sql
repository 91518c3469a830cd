SELECT s.*, coalesce(c.cant_lideres_calif, 0) AS lideres_calificadas
FROM ({member_snapshot}) s
LEFT JOIN ({qualified_leader_counts}) c ON c.clave = s.clave
