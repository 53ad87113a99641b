SELECT 'hub_entidad' AS table_name, count(*) AS row_count FROM $hub_entidad
UNION ALL SELECT 'hub_municipio', count(*) FROM $hub_municipio
UNION ALL SELECT 'hub_delito', count(*) FROM $hub_delito
UNION ALL SELECT 'hub_periodo', count(*) FROM $hub_periodo
UNION ALL SELECT 'link_municipio_delito_periodo', count(*) FROM $link_municipio_delito_periodo
UNION ALL SELECT 'sat_incidencia_mensual', count(*) FROM $sat_incidencia_mensual
