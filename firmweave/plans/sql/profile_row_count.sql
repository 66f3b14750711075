SELECT source, count(*) FILTER (is_valid) AS row_count
FROM $source_names LEFT JOIN $source_rows USING (source) GROUP BY source
