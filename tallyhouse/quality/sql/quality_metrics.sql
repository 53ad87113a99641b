WITH silver AS (
  SELECT _ingestion_date, count(*) AS silver_rows, count(*) FILTER (cantidad < 0) AS negative_rows,
         count(*) FILTER (mes < 1 OR mes > 12) AS invalid_month_rows,
         min(anio) AS min_year, max(anio) AS max_year,
         coalesce(sum(cantidad), 0)::BIGINT AS silver_total,
         count(*) FILTER (nth = 2) AS duplicate_combinations,
         count(DISTINCT [clave_entidad]) AS entities,
         count(DISTINCT [clave_municipio]) AS municipalities,
         count(DISTINCT [tipo_delito]) AS crime_types,
         count(DISTINCT [bien_juridico]) AS legal_goods,
         count(DISTINCT [subtipo_delito]) AS subcrime_types,
         count(DISTINCT [modalidad]) AS modalities
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY _ingestion_date, anio, mes, clave_municipio, bien_juridico, tipo_delito,
                   subtipo_delito, modalidad
    ) AS nth
    FROM silver_counts
  )
  GROUP BY 1
), bronze AS (
  SELECT _ingestion_date, count(*) // 12 AS n, sum(cantidad) AS total,
         count(*) FILTER (cantidad < 0) AS negatives
  FROM $bronze_cells GROUP BY 1
), held AS (
  SELECT _ingestion_date, count(*) AS n, sum(cantidad) AS total FROM quarantine_counts GROUP BY 1
)
SELECT _ingestion_date AS ingestion_date, silver.* EXCLUDE (_ingestion_date),
       coalesce(bronze.n, 0) AS bronze_rows, coalesce(bronze.total, 0)::BIGINT AS bronze_total_raw,
       coalesce(negatives, 0) AS negative_sentinel_rows,
       coalesce(held.n, 0) AS quarantined_rows,
       coalesce(held.total, 0)::BIGINT AS quarantined_total,
       12 * bronze_rows - quarantined_rows AS expected_silver_rows,
       silver_total + quarantined_total - bronze_total_raw AS difference
FROM silver LEFT JOIN bronze USING (_ingestion_date) LEFT JOIN held USING (_ingestion_date)
