WITH records AS MATERIALIZED (
    SELECT * FROM $scored_entities JOIN $company_clusters USING (domain) WHERE NOT set_aside
),
offers AS (
    SELECT cluster, score, unnest(['category', 'location', 'phone', 'name']) AS field,
           unnest([[category], [country, region], [phone], [name]]) AS value
    FROM records
),
best AS (
    SELECT cluster, field, value FROM offers WHERE NOT list_contains(value, '') GROUP BY cluster, field, value
    QUALIFY row_number() OVER (PARTITION BY cluster, field ORDER BY sum(score) DESC, value) = 1
),
chosen AS (SELECT cluster, map_from_entries(list((field, value))) AS fields FROM best GROUP BY cluster),
sizes AS (
    SELECT cluster, count(DISTINCT domain) AS domains, count(*) AS records, max(score) AS best_score
    FROM records GROUP BY cluster
)
SELECT cluster, domains, records, coalesce(fields['category'][1], '') AS category,
       coalesce(fields['location'][1], '') AS country, coalesce(fields['location'][2], '') AS region,
       coalesce(fields['phone'][1], '') AS phone, coalesce(fields['name'][1], '') AS name, best_score
FROM sizes LEFT JOIN chosen USING (cluster)
