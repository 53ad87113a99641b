SELECT row_number() OVER (
         ORDER BY anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad,
                  cantidad
       )::INT AS position,
       anio, mes, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad, cantidad
FROM $latest_silver
QUALIFY position <= 10
