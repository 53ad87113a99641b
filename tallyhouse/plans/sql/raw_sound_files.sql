SELECT file_id FROM $raw_headers JOIN $wide_names USING (name)
GROUP BY file_id HAVING count(*) = 21 AND count(DISTINCT name) = 21
