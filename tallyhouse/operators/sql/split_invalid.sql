SELECT IF(cantidad >= 0, 'silver', 'quarantine') AS layer, anio, count(*) AS cells,
       coalesce(sum(cantidad), 0)::BIGINT AS total
FROM $unpivot_months GROUP BY ALL
