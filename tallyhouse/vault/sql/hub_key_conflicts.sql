WITH hashed AS $latest_hashed_silver, keys(hub_name, hashkey, variants, silver_rows) AS (
  SELECT 'hub_entidad', entidad_hashkey, count(DISTINCT (clave_entidad, entidad)), count(*)
  FROM hashed GROUP BY 2
  UNION ALL
  SELECT 'hub_municipio', municipio_hashkey,
         count(DISTINCT (clave_municipio, municipio, clave_entidad, clave_entidad_str, entidad)),
         count(*)
  FROM hashed GROUP BY 2
  UNION ALL
  SELECT 'hub_delito', delito_hashkey,
         count(DISTINCT (bien_juridico, tipo_delito, subtipo_delito, modalidad)), count(*)
  FROM hashed GROUP BY 2
  UNION ALL
  SELECT 'hub_periodo', periodo_hashkey, count(DISTINCT (anio, mes, fecha_periodo)), count(*)
  FROM hashed GROUP BY 2
)
SELECT * FROM keys WHERE hashkey IS NOT NULL AND variants > 1
