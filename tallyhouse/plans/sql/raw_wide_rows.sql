WITH named AS (
  SELECT file_id, record, map(list(name), list(field)) AS t, map(list(name), list(number)) AS n
  FROM $raw_fields JOIN $raw_headers USING (file_id, place) JOIN $wide_names USING (name)
  WHERE record > 1 AND file_id IN $raw_sound_files
  GROUP BY file_id, record
)
SELECT file_id, n['ano'] AS ano, n['clave_ent'] AS clave_ent, t['entidad'] AS entidad,
       n['cve_municipio'] AS cve_municipio, t['municipio'] AS municipio,
       t['bien_juridico_afectado'] AS bien_juridico_afectado, t['tipo_de_delito'] AS tipo_de_delito,
       t['subtipo_de_delito'] AS subtipo_de_delito, t['modalidad'] AS modalidad,
       n['enero'] AS enero, n['febrero'] AS febrero, n['marzo'] AS marzo, n['abril'] AS abril,
       n['mayo'] AS mayo, n['junio'] AS junio, n['julio'] AS julio, n['agosto'] AS agosto,
       n['septiembre'] AS septiembre, n['octubre'] AS octubre, n['noviembre'] AS noviembre,
       n['diciembre'] AS diciembre
FROM named
