SELECT raw_filename, sha256(content) AS file_sha256, octet_length(content) AS file_size_bytes,
       count(*) AS fetches,
       first(download_id ORDER BY fetched_at, download_id) AS first_download_id,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM downloads GROUP BY 1, 2, 3
