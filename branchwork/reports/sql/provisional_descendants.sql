SELECT owner, child, distance
FROM ({link_walks})
WHERE link_type = 'upline'
  AND owner <> child
  AND child IN (SELECT clave FROM ({newcomers}))
  AND owner IN (SELECT clave FROM ({member_snapshot}) WHERE nivel_ant > 1)
