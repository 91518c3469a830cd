SELECT owner, child, 0 AS generation
FROM ({subtree_pairs}) p
WHERE EXISTS (SELECT 1 FROM app_performance any_version WHERE any_version.clave = p.owner AND any_version.nivel_ant > 1)
