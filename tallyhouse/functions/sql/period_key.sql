SELECT anio, mes, anio_mes, count(*) AS occurrences,
       IF(anio BETWEEN 1000 AND 9999, strftime(try(make_date(anio, mes, 1)), '%Y-%m'), NULL)
         AS derived
FROM $latest_silver GROUP BY ALL
