SELECT file_id, source, accepted, missing_columns, extra_columns FROM $checked_files
