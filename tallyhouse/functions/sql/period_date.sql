SELECT anio, mes, fecha_periodo, count(*) AS occurrences,
       IF(anio BETWEEN 1000 AND 9999, try(make_date(anio, mes, 1)), NULL) AS derived
FROM $latest_silver GROUP BY ALL
