WITH members AS MATERIALIZED $members, candidates AS MATERIALIZED $candidates, ballots AS $ballots,
compared AS (
    SELECT c.source, field, c.is_defined AS own, v.value <> '' AND v.region IS DISTINCT FROM '' AS fused,
           c.value <> v.value OR c.region IS DISTINCT FROM v.region AS differs
    FROM candidates c JOIN $tally v USING (entity, field)
)
SELECT source, field, count(own) AS entities, count(*) FILTER (own) AS own_filled,
       count(*) FILTER (fused) AS fused_filled, count(*) FILTER (fused AND NOT own) AS gained,
       count(*) FILTER (own AND differs) AS replaced
FROM (SELECT field, unnest(['social', 'listing', 'website']) AS source FROM $field_names)
LEFT JOIN compared USING (source, field)
GROUP BY source, field
