SELECT anio, clave_municipio, bien_juridico, tipo_delito, subtipo_delito, modalidad, mes_nombre,
       [enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre, noviembre,
        diciembre][mes] AS cantidad,
       mes
FROM $conform_columns, $month_names
