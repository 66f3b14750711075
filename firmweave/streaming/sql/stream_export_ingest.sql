WITH records AS (
    SELECT file_id, $valid_domain AS is_valid
    FROM (SELECT file_id, fields[if(source = 'website', 'root_domain', 'domain')] AS domain FROM $delivered_records)
)
SELECT file_id, source, accepted, count(*) FILTER (is_valid) AS stored_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows
FROM $export_schema_check LEFT JOIN records USING (file_id) GROUP BY file_id, source, accepted
