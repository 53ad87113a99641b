SELECT * EXCLUDE (old_cantidad, new_cantidad),
       CASE WHEN old_cantidad IS NULL THEN 'added' WHEN new_cantidad IS NULL THEN 'removed'
            WHEN old_cantidad != new_cantidad THEN 'revised' END AS change,
       old_cantidad, new_cantidad, coalesce(new_cantidad, 0) - coalesce(old_cantidad, 0) AS delta
FROM (
  SELECT anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad,
         max(stated) FILTER (_ingestion_date = old_date) AS old_cantidad,
         max(stated) FILTER (_ingestion_date = new_date) AS new_cantidad
  FROM $cell_values, (SELECT max(_ingestion_date) AS old_date FROM $previous_silver),
       (SELECT max(_ingestion_date) AS new_date FROM silver_counts)
  GROUP BY ALL
)
WHERE coalesce(old_cantidad, new_cantidad) IS NOT NULL
