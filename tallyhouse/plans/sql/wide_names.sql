SELECT unnest(['ano', 'clave_ent', 'entidad', 'cve_municipio', 'municipio',
               'bien_juridico_afectado', 'tipo_de_delito', 'subtipo_de_delito',
               'modalidad']) AS name
UNION ALL SELECT mes_nombre FROM $month_names
