SELECT * FROM quarantine_counts
ORDER BY anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad,
         _ingestion_date
