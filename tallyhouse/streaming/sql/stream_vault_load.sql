WITH hashed AS (SELECT *, municipio_delito_periodo_lnk_hashkey AS link_key FROM $hashed_silver),
tables(place, table_name) AS (
  VALUES (1, 'hub_entidad'), (2, 'hub_municipio'), (3, 'hub_delito'), (4, 'hub_periodo'),
         (5, 'link_municipio_delito_periodo'), (6, 'sat_incidencia_mensual')
), stored(place, key) AS (
  SELECT DISTINCT unnest([1, 2, 3, 4, 5]),
         unnest([entidad_hashkey, municipio_hashkey, delito_hashkey, periodo_hashkey, link_key])
  FROM hashed
  UNION ALL
  SELECT 6, link_key FROM hashed WHERE cantidad IS NOT NULL
  GROUP BY link_key, _ingestion_date, cantidad
)
SELECT table_name, count(key) AS row_count, min(key) AS min_hashkey, max(key) AS max_hashkey
FROM tables LEFT JOIN stored USING (place)
GROUP BY table_name
