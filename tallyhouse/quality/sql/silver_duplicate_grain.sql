SELECT anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad,
       count(*) AS copies, min(cantidad) AS min_cantidad, max(cantidad) AS max_cantidad
FROM $latest_silver
GROUP BY ALL HAVING count(*) > 1
