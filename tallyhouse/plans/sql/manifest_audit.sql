SELECT file_id, ingestion_date, raw_filename,
       CASE WHEN content IS NULL THEN 'no_file'
            WHEN document IS NULL THEN 'no_manifest'
            WHEN coalesce(json_type(document, 'file_size_bytes'), '') NOT IN ('BIGINT', 'UBIGINT')
              OR (document ->> 'ingestion_date') IS NULL OR (document ->> 'file_sha256') IS NULL
              OR (document ->> 'record_source') IS NULL THEN 'unreadable'
            WHEN (document ->> 'ingestion_date') != ingestion_date THEN 'wrong_date'
            WHEN (document ->> 'file_size_bytes') != octet_length(content)::TEXT THEN 'wrong_size'
            WHEN (document ->> 'file_sha256') != sha256(content) THEN 'wrong_digest'
            ELSE 'ok' END AS status
FROM raw_files FULL JOIN $manifest_documents USING (file_id)
