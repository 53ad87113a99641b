SELECT clave_entidad, anio::BIGINT AS anio, mes, _ingestion_date AS ingestion_date,
       count(*) AS cells, sum(cantidad)::BIGINT AS total
FROM $bronze_cells
WHERE cantidad >= 0 AND clave_entidad IS NOT NULL AND anio IS NOT NULL
GROUP BY clave_entidad, anio, mes, _ingestion_date
QUALIFY _ingestion_date = max(_ingestion_date) OVER (PARTITION BY clave_entidad, anio, mes)
