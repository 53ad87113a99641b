SELECT periodo_hashkey, anio, mes, anio_mes, fecha_periodo,
       min(_load_datetime_utc) AS load_datetime_utc, min(_record_source) AS record_source
FROM $latest_hashed_silver
GROUP BY ALL
