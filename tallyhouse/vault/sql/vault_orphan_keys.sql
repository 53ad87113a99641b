WITH used AS (
  SELECT unnest(['hub_municipio', 'hub_delito', 'hub_periodo']) AS hub_name,
         unnest([municipio_hashkey, delito_hashkey, periodo_hashkey]) AS hashkey
  FROM $link_municipio_delito_periodo
), known AS (
  SELECT unnest([municipio_hashkey, delito_hashkey, periodo_hashkey]) AS hashkey
  FROM $hashed_silver WHERE _ingestion_date = (SELECT max(_ingestion_date) FROM $previous_silver)
)
SELECT hub_name, hashkey, count(*) AS link_rows FROM used ANTI JOIN known USING (hashkey)
GROUP BY ALL
