SELECT clave_ent, cve_municipio, count(*) AS occurrences,
       printf('%02d', clave_ent) AS clave_entidad_str,
       printf('%05d', cve_municipio) AS clave_municipio_str
FROM bronze_counts GROUP BY ALL
