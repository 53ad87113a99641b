SELECT column_name, spelling, count(*) AS occurrences,
       trim(regexp_replace(spelling, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS cleaned
FROM $latest_bronze UNPIVOT INCLUDE NULLS (
  spelling FOR column_name IN (
    entidad, municipio, bien_juridico_afectado, tipo_de_delito, subtipo_de_delito, modalidad
  )
)
GROUP BY ALL
