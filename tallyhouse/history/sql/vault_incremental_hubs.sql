WITH keys AS (
  SELECT unnest(['hub_entidad', 'hub_municipio', 'hub_delito', 'hub_periodo']) AS hub_name,
         unnest([entidad_hashkey, municipio_hashkey, delito_hashkey, periodo_hashkey]) AS hashkey,
         unnest([clave_entidad_str, clave_municipio_str, offence_key, anio_mes]) AS business_key,
         _ingestion_date AS first_seen, _load_datetime_utc, _record_source
  FROM $hashed_silver
)
SELECT hub_name, hashkey, business_key, first_seen,
       min(_load_datetime_utc) AS load_datetime_utc, min(_record_source) AS record_source
FROM keys
WHERE hashkey IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY first_seen = min(first_seen) OVER (PARTITION BY hub_name, hashkey)
