SELECT ano AS anio, make_date(2025, mes, 1)::TIMESTAMP AS fecha, mes::BIGINT AS mes,
       upper(m.mes_nombre[1]) || m.mes_nombre[2:] AS mes_nombre,
       printf('%02d', clave_ent) AS clave_entidad, printf('%05d', cve_municipio) AS cvegeo,
       entidad, municipio, bien_juridico_afectado AS bien_juridico, tipo_de_delito AS tipo_delito,
       subtipo_de_delito AS subtipo_delito, modalidad,
       coalesce([enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre,
                 noviembre, diciembre][mes], 0) AS incidencia,
       'REGISTRO' AS record_source
FROM $raw_wide_rows JOIN raw_files USING (file_id), $month_names m
WHERE ano = 2025 AND ingestion_date = (SELECT max(ingestion_date) FROM raw_files)
