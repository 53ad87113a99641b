SELECT bien_juridico, tipo_delito, subtipo_delito, modalidad, count(*) AS occurrences,
       delito_hashkey
FROM $latest_hashed_silver GROUP BY ALL
