SELECT coalesce(header, '') AS header, count(*) AS occurrences, name AS column_name
FROM $raw_headers GROUP BY ALL
