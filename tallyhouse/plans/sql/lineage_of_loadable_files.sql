SELECT * FROM $raw_lineage WHERE file_id IN $raw_sound_files
