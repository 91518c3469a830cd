SELECT owner, (row_number() OVER (PARTITION BY owner ORDER BY vta_personal DESC, child))::INTEGER AS place,
       child, vta_personal
FROM ({placed_below})
WHERE owner_rank > 1 AND vta_personal > 0
QUALIFY place <= 10
