SELECT delito_hashkey, bien_juridico, tipo_delito, subtipo_delito, modalidad,
       min(_load_datetime_utc) AS load_datetime_utc, min(_record_source) AS record_source
FROM $latest_hashed_silver
GROUP BY ALL
