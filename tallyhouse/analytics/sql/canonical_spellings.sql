WITH spellings AS (
  SELECT column_name, spelling, count(*) AS occurrences,
         regexp_extract_all(lower(regexp_replace(
           strip_accents(translate(spelling, 'ß' || chr(160), 'á ')), '[^\x00-\x7F]', '', 'g'
         )), '[a-z0-9]+') AS words,
         trim(regexp_replace(spelling, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS cleaned
  FROM monthly_counts UNPIVOT (spelling FOR column_name IN (entidad, bien_juridico, tipo_delito))
  GROUP BY column_name, spelling
)
SELECT column_name, spelling, occurrences,
       first(cleaned) OVER (
         PARTITION BY column_name, words, IF(words = [], cleaned, '')
         ORDER BY occurrences DESC, spelling
       ) AS canonical
FROM spellings
