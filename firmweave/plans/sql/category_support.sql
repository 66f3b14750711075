SELECT *, row_number() OVER (PARTITION BY domain ORDER BY sources DESC, row_count DESC, category_key)::INT AS position
FROM (
    SELECT domain, category_key, count(DISTINCT source)::INT AS sources, count(*) AS row_count
    FROM (SELECT domain, source, unnest($category_keys) AS category_key FROM $source_rows WHERE is_valid)
    GROUP BY domain, category_key
)
