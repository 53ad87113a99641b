SELECT municipio_delito_periodo_lnk_hashkey, municipio_hashkey, delito_hashkey, periodo_hashkey,
       _ingestion_date AS first_seen,
       min(_load_datetime_utc) AS load_datetime_utc, min(_record_source) AS record_source
FROM $hashed_silver
WHERE municipio_delito_periodo_lnk_hashkey IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
QUALIFY first_seen = min(first_seen) OVER (PARTITION BY municipio_delito_periodo_lnk_hashkey)
