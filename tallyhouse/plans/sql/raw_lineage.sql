-- The lineage of the files whose manifest can supply it.
SELECT * FROM (
  SELECT file_id, document ->> 'record_source' AS _record_source,
         'ingestion_date=' || ingestion_date || '/' || raw_filename AS _source_file,
         document ->> 'file_sha256' AS _source_file_sha256, ingestion_date AS _ingestion_date
  FROM raw_files JOIN $manifest_documents USING (file_id)
  WHERE (document ->> 'ingestion_date') = ingestion_date
)
WHERE _record_source IS NOT NULL AND _source_file_sha256 IS NOT NULL
