WITH headers AS (SELECT file_id, list(name ORDER BY place) AS found FROM $raw_headers GROUP BY 1),
files AS (
  SELECT file_id, coalesce(found, []) AS names, (SELECT list(name) FROM $wide_names) AS expected,
         list_sort(list_distinct([n FOR n IN coalesce(found, []) IF n != ''])) AS given
  FROM raw_files LEFT JOIN headers USING (file_id)
)
SELECT file_id, len(names)::INT AS column_count, array_to_string(names, ',') AS normalized,
       array_to_string([n FOR n IN list_sort(expected) IF n NOT IN names], ',') AS missing,
       array_to_string([n FOR n IN given IF len([m FOR m IN names IF m = n]) > 1], ',') AS clashing,
       array_to_string([n FOR n IN given IF n NOT IN expected], ',') AS extra,
       len([n FOR n IN names IF n = ''])::INT AS unnamed
FROM files
