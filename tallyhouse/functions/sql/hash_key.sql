SELECT clave_municipio_str, count(*) AS occurrences, municipio_hashkey
FROM $latest_hashed_silver GROUP BY ALL
