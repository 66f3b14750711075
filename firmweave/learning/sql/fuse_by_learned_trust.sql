WITH members AS MATERIALIZED $members,
candidates AS MATERIALIZED (
    SELECT fixed.* REPLACE (
        row_number() OVER (PARTITION BY entity, field ORDER BY round(coalesce(trust, 0), 9) DESC, trust_rank)
        AS trust_rank
    )
    FROM $candidates fixed LEFT JOIN $source_trust_weights USING (field, source)
),
ballots AS $ballots
SELECT any_value(domain) AS domain, max(value) FILTER (field = 'category') AS category,
       max(value) FILTER (field = 'location') AS country, max(region) AS region,
       max(value) FILTER (field = 'phone') AS phone, max(value) FILTER (field = 'name') AS name,
       (10 * max(sources) + sum(defined + 2 * similarity))::INT AS score
FROM $tally
GROUP BY entity
