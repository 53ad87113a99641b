SELECT file_id, document ->> 'source_system' AS source_system,
       document ->> 'dataset_name' AS dataset_name, document ->> 'source_url' AS source_url,
       document ->> 'raw_filename' AS raw_filename,
       document ->> 'ingestion_datetime_utc' AS ingestion_datetime_utc,
       document ->> 'ingestion_date' AS ingestion_date,
       IF(json_type(document, 'file_size_bytes') LIKE '%BIGINT',
          (document ->> 'file_size_bytes')::BIGINT, NULL) AS file_size_bytes,
       try_cast(document ->> 'file_size_mb' AS DOUBLE) AS file_size_mb,
       document ->> 'file_sha256' AS file_sha256, document ->> 'record_source' AS record_source
FROM $manifest_documents
