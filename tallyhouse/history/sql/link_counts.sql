SELECT municipio_delito_periodo_lnk_hashkey AS key, _ingestion_date AS released,
       sum(cantidad)::BIGINT AS cantidad
FROM $hashed_silver
WHERE key IS NOT NULL AND cantidad IS NOT NULL
GROUP BY ALL
