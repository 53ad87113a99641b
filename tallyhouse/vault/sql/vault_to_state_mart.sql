SELECT state AS clave_entidad, kind AS tipo_delito, anio_mes, count(*) AS satellite_rows,
       coalesce(sum(cantidad), 0)::BIGINT AS total
FROM (
  SELECT *, min(clave_entidad) OVER (PARTITION BY municipio_hashkey) AS state,
         min(upper(trim(tipo_delito, ' '))) OVER (PARTITION BY delito_hashkey) AS kind
  FROM $latest_hashed_silver
)
WHERE municipio_delito_periodo_lnk_hashkey IS NOT NULL
GROUP BY ALL
