SELECT clave_municipio, tipo_delito, count(*) AS months, avg(total) AS mean_total,
       (count(*) * sum(period * total) - sum(period) * sum(total))
         / (count(*) * sum(period * period) - sum(period) * sum(period)) AS slope
FROM $pair_series
GROUP BY ALL HAVING count(*) >= 12
