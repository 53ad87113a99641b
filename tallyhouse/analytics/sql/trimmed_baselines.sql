-- Trims pass by pass, as the rule is worded, and keeps each series' last state.
WITH RECURSIVE passes(clave_municipio, tipo_delito, kept) AS (
  SELECT clave_municipio, tipo_delito, list(total::HUGEINT) FROM $pair_series GROUP BY ALL
  UNION
  SELECT clave_municipio, tipo_delito,
         [x FOR x IN kept
          IF n * x - s <= 3 * n OR (n * x - s) * (n * x - s) * (n - 1) <= 9 * n * (n * q - s * s)]
  FROM (
    SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q FROM passes
  )
)
SELECT clave_municipio, tipo_delito, min(len(kept)) AS months_kept,
       max(len(kept)) - min(len(kept)) AS months_dropped,
       arg_min(list_avg(kept), len(kept)) AS baseline_mean,
       min(list_max(kept))::BIGINT AS baseline_max
FROM passes GROUP BY ALL
