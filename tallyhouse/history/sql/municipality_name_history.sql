WITH names AS (
  SELECT clave_municipio, _ingestion_date AS valid_from, municipio
  FROM silver_counts
  WHERE clave_municipio IS NOT NULL AND municipio IS NOT NULL
  GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (
    PARTITION BY clave_municipio, _ingestion_date ORDER BY count(*) DESC, municipio
  ) = 1
), changes AS (
  SELECT * FROM names
  QUALIFY municipio IS DISTINCT FROM lag(municipio) OVER (
    PARTITION BY clave_municipio ORDER BY valid_from
  )
)
SELECT clave_municipio, (row_number() OVER versions)::INT AS version, municipio, valid_from,
       lead(valid_from) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY clave_municipio ORDER BY valid_from)
