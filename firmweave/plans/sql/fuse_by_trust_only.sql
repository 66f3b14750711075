WITH members AS MATERIALIZED $members, candidates AS MATERIALIZED $candidates, ballots AS $ballots,
trusted AS (
    SELECT entity, field, coalesce(value, '') AS text, coalesce(region, '') AS second FROM candidates
    QUALIFY row_number() OVER (PARTITION BY entity, field ORDER BY value IS NULL, trust_rank) = 1
)
SELECT domain, max(text) FILTER (field = 'category') AS category, max(text) FILTER (field = 'location') AS country,
       max(second) FILTER (field = 'location') AS region, max(text) FILTER (field = 'phone') AS phone,
       max(text) FILTER (field = 'name') AS name,
       count(*) FILTER (text <> v.value OR second <> v.region)::INT AS fields_differing
FROM trusted JOIN $tally v USING (entity, field) GROUP BY entity, domain
