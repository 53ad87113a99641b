WITH counted AS (
  SELECT anio, tipo_delito, level, clave_municipio AS member, sum(cantidad) AS n,
         IF(level = 'nation', NULL, clave_entidad) AS state,
         IF(level = 'municipality', clave_municipio, NULL) AS code
  FROM $latest_silver, (SELECT unnest(['municipality', 'state', 'nation']) AS level)
  WHERE anio >= 2015 AND mes BETWEEN 1 AND 12 AND cantidad >= 0 AND tipo_delito IS NOT NULL
    AND clave_entidad IS NOT NULL AND clave_municipio IS NOT NULL
  GROUP BY ALL
), places AS (
  SELECT counted.anio, tipo_delito, level, state, code, sum(n)::BIGINT AS total,
         coalesce(sum(n) FILTER (people > 0), 0)::BIGINT AS covered_total,
         coalesce(sum(people), 0)::BIGINT AS population
  FROM counted
  LEFT JOIN $inhabitants census ON census.clave_municipio = member AND census.anio = counted.anio
  GROUP BY ALL
), rated AS (
  SELECT *, 1e5 * covered_total / nullif(population, 0) AS rate FROM places
)
SELECT anio, tipo_delito, level, state AS clave_entidad, code AS clave_municipio,
       total, covered_total, population, rate,
       rate / nullif(max(rate) FILTER (level = 'nation') OVER (PARTITION BY anio, tipo_delito), 0)
         AS national_ratio,
       IF(rate IS NULL, NULL, 1 + (
         SELECT count(*) FROM places other
         WHERE other.anio = rated.anio AND other.tipo_delito = rated.tipo_delito
           AND other.level = rated.level
           AND other.covered_total::HUGEINT * rated.population
               > rated.covered_total::HUGEINT * other.population)) AS position
FROM rated
