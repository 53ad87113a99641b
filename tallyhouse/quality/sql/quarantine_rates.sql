SELECT _ingestion_date AS ingestion_date, clave_entidad, anio::BIGINT AS anio, count(*) AS cells,
       count(*) - count(cantidad) AS null_cells, count(*) FILTER (cantidad < 0) AS negative_cells,
       100 * (null_cells + negative_cells) / cells AS unreported_pct,
       count(DISTINCT clave_municipio) FILTER (cantidad IS NULL OR cantidad < 0)
         AS municipalities_affected
FROM $bronze_cells
GROUP BY 1, 2, 3
