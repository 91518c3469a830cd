SELECT s.*, coalesce(m.cantidad, 0) AS incorporadas_activas,
       coalesce(m.vta_incorporadas, 0)::DECIMAL(28, 2) AS vta_incorporadas
FROM ({member_snapshot}) s
LEFT JOIN ({active_recruit_metrics}) m ON m.brk_sponsor = s.clave
