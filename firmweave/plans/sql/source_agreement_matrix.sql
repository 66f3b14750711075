WITH members AS MATERIALIZED $members, candidates AS $candidates, ballots AS MATERIALIZED $ballots,
meetings AS (
    SELECT entity, field, a.source AS source_a, b.source AS source_b, bool_or(a.key = b.key) AS agree
    FROM ballots a JOIN ballots b USING (entity, field) GROUP BY ALL
),
cells AS (
    SELECT field, unnest(['social', 'social', 'listing']) AS source_a,
           unnest(['listing', 'website', 'website']) AS source_b
    FROM $field_names
)
SELECT field, source_a, source_b, count(agree) AS compared, count(*) FILTER (agree) AS agreeing,
       avg(agree::INT) AS rate
FROM cells LEFT JOIN meetings USING (field, source_a, source_b) GROUP BY field, source_a, source_b
