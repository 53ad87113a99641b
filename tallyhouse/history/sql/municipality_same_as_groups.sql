WITH RECURSIVE names AS (
  SELECT DISTINCT clave_municipio AS code, clave_entidad, nullif(municipio, '') AS name
  FROM silver_counts WHERE clave_municipio IS NOT NULL
), reached(code, other) AS (
  SELECT code, code FROM names
  UNION
  SELECT reached.code, b.code
  FROM reached JOIN names a ON a.code = other
  JOIN names b ON a.clave_entidad = b.clave_entidad AND a.name = b.name
)
SELECT code AS clave_municipio, min(other) AS master_code, count(*) AS group_size
FROM reached GROUP BY code
