SELECT acd_clave, acd_child,
       coalesce(
           (SELECT max(generation) FROM ({generation_pairs}) paid
            WHERE paid.owner = acd_clave AND paid.child = acd_child AND acd_registro_activo = 1),
           acd_generation
       ) AS acd_generation,
       acd_registro_activo
FROM app_cli_desc
