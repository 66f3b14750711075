WITH delivered AS (
    SELECT source, file_id, record_no, fields, expected,
           fields[if(source = 'website', 'root_domain', 'domain')] AS domain,
           if(source = 'listing', fields['address'], '') AS branch
    FROM $delivered_records JOIN $source_columns USING (source)
),
latest AS (
    SELECT source, domain, branch, file_id, delivered_at, expected, [fields[name] FOR name IN expected] AS record
    FROM delivered JOIN export_files USING (file_id, source)
    WHERE $valid_domain AND branch IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, domain, branch ORDER BY delivered_at DESC, file_id DESC, record_no DESC
    )
),
stored AS (
    SELECT source, domain, branch, list([nullif(value, '') FOR value IN own]) AS versions
    FROM (
        SELECT 'social' AS source, domain, '' AS branch, list_value(*COLUMNS(*)) AS own FROM social
        UNION ALL SELECT 'listing', domain, address, list_value(*COLUMNS(*)) FROM listing
        UNION ALL SELECT 'website', root_domain, '', list_value(*COLUMNS(*)) FROM website
    )
    GROUP BY source, domain, branch
)
SELECT source, domain, if(source = 'listing', branch, NULL) AS address, file_id, delivered_at,
       coalesce(len(versions), 0) AS stored_rows, if(versions IS NULL, 'new', 'changed') AS change,
       coalesce(array_to_string([
           expected[place] FOR place IN generate_series(1, len(expected))
           IF len([1 FOR own IN versions IF own[place] IS DISTINCT FROM record[place]]) > 0
       ], ','), '') AS changed_columns
FROM latest LEFT JOIN stored USING (source, domain, branch)
WHERE coalesce(len([1 FOR own IN versions IF own IS NOT DISTINCT FROM record]), 0) = 0
