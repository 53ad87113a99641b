SELECT anio, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad,
       count(*) AS copies
FROM $conform_columns GROUP BY ALL HAVING copies > 1
