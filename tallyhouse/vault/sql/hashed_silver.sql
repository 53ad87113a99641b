SELECT *,
       upper(trim(bien_juridico, ' ')) || '|' || upper(trim(tipo_delito, ' ')) || '|'
         || upper(trim(subtipo_delito, ' ')) || '|' || upper(trim(modalidad, ' ')) AS offence_key,
       sha256('ENTIDAD|' || clave_entidad_str) AS entidad_hashkey,
       sha256('MUNICIPIO|' || clave_municipio_str) AS municipio_hashkey,
       sha256('DELITO|' || offence_key) AS delito_hashkey,
       sha256('PERIODO|' || anio_mes) AS periodo_hashkey,
       sha256('L_MDP|' || municipio_hashkey || '|' || delito_hashkey || '|' || periodo_hashkey)
         AS municipio_delito_periodo_lnk_hashkey
FROM silver_counts
