SELECT row_number() OVER ()::INT AS position, *
FROM (SELECT COLUMNS('^[a-z]') FROM $latest_bronze ORDER BY ALL LIMIT 5)
