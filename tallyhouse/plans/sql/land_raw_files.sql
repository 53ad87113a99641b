SELECT 'REGISTRO' AS source_system, 'incidencia_delictiva_municipal' AS dataset_name,
       source_url, raw_filename,
       replace(strftime(utc, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
         AS ingestion_datetime_utc,
       strftime(utc, '%Y-%m-%d') AS ingestion_date, octet_length(content) AS file_size_bytes,
       round_even(octet_length(content) * 10000 / 1048576, 0) / 10000 AS file_size_mb,
       sha256(content) AS file_sha256, 'REGISTRO' AS record_source
FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM downloads)
QUALIFY row_number() OVER (
  PARTITION BY utc::DATE, raw_filename ORDER BY utc DESC, download_id DESC
) = 1
