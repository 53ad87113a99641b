SELECT entidad_hashkey, clave_entidad, clave_entidad_str, entidad,
       min(_load_datetime_utc) AS load_datetime_utc, min(_record_source) AS record_source
FROM $latest_hashed_silver
GROUP BY ALL
