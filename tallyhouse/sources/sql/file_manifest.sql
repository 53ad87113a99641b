SELECT file_id, ingestion_date, raw_filename, octet_length(content) AS file_size_bytes,
       round_even(file_size_bytes * 10000 / 1048576, 0) / 10000 AS file_size_mb,
       sha256(content) AS file_sha256
FROM raw_files
