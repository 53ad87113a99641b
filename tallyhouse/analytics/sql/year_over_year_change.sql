WITH series AS $pair_series
SELECT clave_municipio, tipo_delito, anio, mes, total, prior_total, total - prior_total AS delta,
       100 * delta / nullif(prior_total, 0) AS delta_pct
FROM series LEFT JOIN (
  SELECT clave_municipio, tipo_delito, period + 12 AS period, total AS prior_total FROM series
) USING (clave_municipio, tipo_delito, period)
