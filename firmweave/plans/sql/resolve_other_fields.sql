WITH members AS MATERIALIZED $members,
offers AS (
    SELECT entity, domain, set_aside, source, 'city' AS field, city AS value, lower(trim(city, $blanks)) AS key
    FROM members
    UNION ALL
    SELECT entity, domain, set_aside, source, 'zip', zip_code, lower(regexp_replace(zip_code, '[^A-Za-z0-9]', '', 'g'))
    FROM members
),
candidates AS (
    SELECT *, NULL::VARCHAR AS region, coalesce(value <> '', false) AS is_defined,
           list_position(['website', 'listing', 'social'], source) AS ballot_rank, ballot_rank AS trust_rank
    FROM offers
),
ballots AS (SELECT *, 0 AS place FROM candidates WHERE key <> ''),
votes AS MATERIALIZED $tally
SELECT c.domain, c.value AS city, c.defined AS city_defined, c.similarity AS city_similarity,
       z.value AS zip_code, z.defined AS zip_defined, z.similarity AS zip_similarity
FROM votes c JOIN votes z USING (entity) WHERE c.field = 'city' AND z.field = 'zip'
