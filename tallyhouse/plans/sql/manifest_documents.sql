SELECT file_id, IF(json_valid(body), body, '{}')::JSON AS document FROM raw_manifests
