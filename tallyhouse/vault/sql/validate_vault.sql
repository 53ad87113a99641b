WITH link AS $link_municipio_delito_periodo, sat AS $sat_incidencia_mensual,
silver AS (SELECT count(*) AS n, coalesce(sum(cantidad), 0) AS total FROM $latest_silver),
tables(t, name) AS (
  VALUES (1, 'hub_entidad'), (2, 'hub_municipio'), (3, 'hub_delito'), (4, 'hub_periodo'),
         (5, 'link_municipio_delito_periodo'), (6, 'sat_incidencia_mensual')
), owned(home, key) AS (
  SELECT 1, entidad_hashkey FROM $hub_entidad
  UNION ALL SELECT 2, municipio_hashkey FROM $hub_municipio
  UNION ALL SELECT 3, delito_hashkey FROM $hub_delito
  UNION ALL SELECT 4, periodo_hashkey FROM $hub_periodo
  UNION ALL SELECT 5, municipio_delito_periodo_lnk_hashkey FROM link
  UNION ALL SELECT 6, hashdiff FROM sat
), pointers(home, key) AS (
  SELECT unnest([2, 3, 4]), unnest([municipio_hashkey, delito_hashkey, periodo_hashkey]) FROM link
  UNION ALL SELECT 5, municipio_delito_periodo_lnk_hashkey FROM sat
), assertions(kind, t, check_name, observed, expected) AS (
  SELECT 1, t, name || '_exists', 1, 1 FROM tables
  UNION ALL
  SELECT 2, t, name || '_rows', (SELECT count(*) FROM owned WHERE home = t),
         CASE t WHEN 1 THEN 32 WHEN 4 THEN 132 ELSE (SELECT n FROM silver) END
  FROM tables WHERE t IN (1, 4, 5, 6)
  UNION ALL
  SELECT 3, t, name || IF(t = 6, '_null_hashdiffs', '_null_keys'),
         (SELECT count(*) FROM owned WHERE home = t AND key IS NULL), 0
  FROM tables
  UNION ALL
  SELECT 4, t, name || '_duplicate_keys',
         (SELECT count(*) FROM (SELECT home FROM owned GROUP BY home, key HAVING count(*) > 1)
          WHERE home = t), 0
  FROM tables WHERE t <= 5
  UNION ALL
  SELECT 5, t, name || '_orphans',
         (SELECT count(*) FROM pointers ANTI JOIN owned USING (home, key) WHERE home = t), 0
  FROM tables WHERE t BETWEEN 2 AND 5
  UNION ALL
  SELECT 6, 6, 'sat_incidencia_mensual_total', coalesce(sum(cantidad), 0),
         (SELECT total FROM silver)
  FROM sat
)
SELECT row_number() OVER (ORDER BY kind, t)::INT AS position, check_name,
       observed::BIGINT AS observed, expected::BIGINT AS expected,
       IF(observed = expected, 'PASS', 'FAIL') AS status
FROM assertions
