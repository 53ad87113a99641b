-- One row per data record and header field; an absent field is null.
SELECT file_id, record, place, header, name, field, number
FROM (SELECT DISTINCT file_id, record FROM $raw_fields WHERE record > 1)
JOIN $raw_headers USING (file_id)
LEFT JOIN $raw_fields USING (file_id, record, place)
