SELECT _ingestion_date, count(DISTINCT clave_entidad) AS state_codes,
       count(DISTINCT entidad) AS state_names,
       count(DISTINCT clave_municipio) AS municipality_codes,
       count(DISTINCT municipio) AS municipality_names
FROM silver_counts GROUP BY ALL
