SELECT count(*) AS row_count, min(anio) AS first_year, max(anio) AS last_year,
       count(DISTINCT [clave_entidad]) AS states,
       count(DISTINCT [clave_municipio]) AS municipalities,
       count(DISTINCT [tipo_delito]) AS offence_types, coalesce(sum(cantidad), 0)::BIGINT AS total
FROM $latest_silver
