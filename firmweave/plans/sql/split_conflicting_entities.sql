WITH whole AS MATERIALIZED $members,
verdicts AS (
    WITH members AS (SELECT * FROM whole), candidates AS MATERIALIZED $candidates, ballots AS $ballots
    SELECT entity, bool_or(field = 'name' AND rule = 'trusted') AND bool_or(field = 'phone' AND similarity = 0) AS split
    FROM $tally GROUP BY entity
),
members AS MATERIALIZED (
    SELECT * REPLACE (if(split, 'split ' || source || entity, entity) AS entity) FROM whole JOIN verdicts USING (entity)
),
candidates AS MATERIALIZED $candidates, ballots AS $ballots
SELECT domain, max(value) FILTER (field = 'category') AS category, max(value) FILTER (field = 'location') AS country,
       max(region) AS region, max(value) FILTER (field = 'phone') AS phone, max(value) FILTER (field = 'name') AS name,
       (10 * sources + sum(defined + 2 * similarity))::INT AS score, entity LIKE 'split %' AS was_split
FROM $tally GROUP BY entity, domain, sources
