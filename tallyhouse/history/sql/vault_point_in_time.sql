SELECT key AS municipio_delito_periodo_lnk_hashkey,
       max(released) FILTER (released <= '2025-12-31') AS known_at,
       arg_max(cantidad, released) FILTER (released <= '2025-12-31') AS cantidad_then,
       arg_max(cantidad, released) AS cantidad_now
FROM $link_counts
GROUP BY key HAVING known_at IS NOT NULL
