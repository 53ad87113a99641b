-- One row per header field. Beyond accents, these are Latin-1's compatibility letters and digits.
SELECT file_id, place, field AS header,
       trim(regexp_replace(lower(regexp_replace(
         strip_accents(translate(coalesce(field, ''), 'ªº¹²³' || chr(160), 'ao123 ')),
         '[^\x00-\x7F]', '', 'g')), '[^a-z0-9]+', '_', 'g'), '_') AS name
FROM $raw_fields
WHERE record = 1
