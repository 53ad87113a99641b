SELECT key AS municipio_delito_periodo_lnk_hashkey, released AS valid_from,
       lead(released) OVER (PARTITION BY key ORDER BY released) AS valid_to,
       sha256('SAT_INCIDENCIA|' || cantidad) AS hashdiff, cantidad
FROM (
  SELECT * FROM $link_counts
  QUALIFY cantidad IS DISTINCT FROM lag(cantidad) OVER (PARTITION BY key ORDER BY released)
)
