WITH listed AS ({member_snapshot})
SELECT brk_sponsor, count(*) AS cantidad, sum(vta_personal)::DECIMAL(28, 2) AS vta_incorporadas,
       (brk_sponsor IN (SELECT clave FROM listed)) IS TRUE AS sponsor_listed
FROM listed
WHERE vta_personal <> 0
GROUP BY brk_sponsor
