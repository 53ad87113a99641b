SELECT clave_municipio, tipo_delito, sum(cantidad)::BIGINT AS estimated_total,
       (sum(sum(cantidad)) OVER ())::BIGINT AS grand_total
FROM $latest_silver
WHERE cantidad > 0 AND clave_municipio IS NOT NULL AND tipo_delito IS NOT NULL
GROUP BY 1, 2
QUALIFY 1000 * estimated_total >= grand_total
