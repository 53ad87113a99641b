WITH held AS (
  SELECT struct_pack(anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito,
                     modalidad) AS cell,
         min(_ingestion_date) AS first_quarantined,
         count(DISTINCT _ingestion_date) AS times_quarantined
  FROM quarantine_counts
  WHERE anio + mes + clave_municipio IS NOT NULL
    AND bien_juridico || tipo_delito || subtipo_delito || modalidad IS NOT NULL
  GROUP BY 1
), reported AS (
  SELECT struct_pack(anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito,
                     modalidad) AS cell,
         _ingestion_date AS resolved_date, sum(cantidad)::BIGINT AS resolved_cantidad
  FROM silver_counts WHERE cantidad >= 0 GROUP BY 1, 2
), earliest AS (
  SELECT held.*, resolved_date, resolved_cantidad
  FROM held LEFT JOIN reported ON held.cell = reported.cell AND resolved_date > first_quarantined
  QUALIFY row_number() OVER (PARTITION BY held.cell ORDER BY resolved_date) = 1
)
SELECT cell.*, first_quarantined, times_quarantined, resolved_date, resolved_cantidad FROM earliest
