-- One row per field of every raw file; record 1 is the header. Latin-1 bytes are code points.
WITH decoded AS (
  SELECT file_id,
         ('"' || regexp_replace(hex(content), '(..)', '\\u00\1', 'g') || '"') ->> '$' AS text
  FROM raw_files
), records AS (
  SELECT file_id, generate_subscripts(found, 1) AS record, unnest(found) AS line
  FROM (SELECT file_id, regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+') AS found FROM decoded)
), fields AS (
  SELECT file_id, record, generate_subscripts(found, 1) AS place, unnest(found) AS written
  FROM (SELECT *, regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1) AS found FROM records)
)
SELECT file_id, record, place,
       nullif(IF(written LIKE '"%', replace(written[2:-2], '""', '"'), written), '') AS field,
       IF(regexp_full_match(field, ' *[+-]?[0-9]+ *'), try_cast(field AS BIGINT), NULL) AS number
FROM fields
