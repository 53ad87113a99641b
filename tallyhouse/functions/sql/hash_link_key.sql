SELECT clave_municipio_str, bien_juridico, tipo_delito, subtipo_delito, modalidad, anio_mes,
       count(*) AS occurrences, municipio_delito_periodo_lnk_hashkey
FROM $latest_hashed_silver GROUP BY ALL
