SELECT ano AS anio, cve_municipio AS clave_municipio, bien_juridico_afectado AS bien_juridico,
       tipo_de_delito AS tipo_delito, subtipo_de_delito AS subtipo_delito, modalidad,
       enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre, noviembre,
       diciembre
FROM $latest_bronze
