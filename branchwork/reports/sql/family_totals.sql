WITH members AS ({placed_members}),
lost AS (WITH app_performance AS (SELECT * FROM members) SELECT *, true AS is_lost FROM ({breakaway_members})),
below AS (SELECT b.*, is_lost IS NULL AS stays FROM ({placed_below}) b LEFT JOIN lost USING (owner, child))
SELECT clave,
       count(*) FILTER (stays) AS family_size,
       count(*) FILTER (stays AND b.vta_personal <> 0) AS family_active,
       coalesce(sum(b.vta_personal) FILTER (stays), 0)::DECIMAL(28, 2) AS family_sales,
       count(*) FILTER (NOT stays) AS breakaway_size,
       coalesce(sum(b.vta_personal) FILTER (NOT stays), 0)::DECIMAL(28, 2) AS breakaway_sales
FROM members
LEFT JOIN below b ON owner = clave
GROUP BY clave
