-- Each fully keyed cell's counts per snapshot: all of them, and those of 0 or more.
SELECT anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad,
       _ingestion_date, sum(cantidad)::BIGINT AS stated,
       (sum(cantidad) FILTER (cantidad >= 0))::BIGINT AS reported
FROM silver_counts
WHERE anio + mes + clave_municipio IS NOT NULL
  AND bien_juridico || tipo_delito || subtipo_delito || modalidad IS NOT NULL
GROUP BY ALL
