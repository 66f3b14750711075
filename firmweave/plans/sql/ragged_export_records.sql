SELECT file_id, record_no, source, header_fields, record_fields
FROM $delivered_records WHERE header_fields <> record_fields
