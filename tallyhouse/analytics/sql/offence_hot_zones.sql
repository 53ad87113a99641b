WITH RECURSIVE rates AS (
  SELECT clave_municipio AS code, 1e5 * sum(cantidad) / people AS rate
  FROM $latest_silver JOIN $inhabitants USING (clave_municipio, anio)
  WHERE anio = 2025 AND mes BETWEEN 1 AND 12 AND cantidad >= 0
  GROUP BY clave_municipio, people
), near AS (
  SELECT code AS a, code AS b FROM rates
  UNION SELECT municipio_a, municipio_b FROM municipal_links WHERE shares_border
  UNION SELECT municipio_b, municipio_a FROM municipal_links WHERE shares_border
), scored AS (
  SELECT code, rate, w - 1 AS neighbours,
         IF(s > 0 AND w < n, (local - w * m) / (s * sqrt(w * (n - w) / (n - 1))), NULL) AS z_score
  FROM rates
  JOIN (SELECT a AS code, count(*) AS w, sum(rate) AS local FROM near JOIN rates ON code = b GROUP BY a)
    USING (code),
  (SELECT count(*) AS n, avg(rate) AS m, stddev_pop(rate) AS s FROM rates)
), reach(code, reached) AS (
  SELECT code, code FROM scored WHERE z_score > 1.96
  UNION
  SELECT reach.code, b FROM reach JOIN near ON a = reached JOIN scored ON scored.code = b
  WHERE z_score > 1.96
)
SELECT code AS clave_municipio, rate, neighbours, z_score, zone_code, zone_size
FROM scored
LEFT JOIN (SELECT code, min(reached) AS zone_code, count(*) AS zone_size FROM reach GROUP BY code)
  USING (code)
