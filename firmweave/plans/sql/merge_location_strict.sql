WITH members AS MATERIALIZED $members,
candidates AS MATERIALIZED (SELECT * FROM $candidates WHERE field = 'location'),
ballots AS (
    SELECT *, 0 AS place, [lower(trim(value, $blanks)), lower(trim(region, $blanks))] AS key
    FROM candidates WHERE key[1] <> '' AND key[2] <> ''
)
SELECT domain, value AS country, region, defined, similarity FROM $tally
