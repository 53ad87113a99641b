WITH nodes AS (
  SELECT anio, depth, [bien_juridico, tipo_delito, subtipo_delito, modalidad][:depth] AS path,
         sum(cantidad)::BIGINT AS total,
         count(DISTINCT clave_municipio) FILTER (cantidad > 0) AS municipalities
  FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM $reported_silver)
  WHERE bien_juridico || tipo_delito || subtipo_delito || modalidad IS NOT NULL
  GROUP BY ALL
)
SELECT anio, depth, path[1] AS bien_juridico, path[2] AS tipo_delito, path[3] AS subtipo_delito,
       path[4] AS modalidad, total, municipalities,
       IF(depth > 0, 100 * total, NULL)
         / nullif(sum(total) OVER (PARTITION BY anio, depth, path[:depth - 1]), 0) AS parent_pct
FROM nodes
