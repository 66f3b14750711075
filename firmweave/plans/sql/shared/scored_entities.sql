-- One row per entity, with each field's outcome as a struct.
SELECT *, category_vote.value AS category, location_vote.value AS country, location_vote.region AS region,
       phone_vote.value AS phone, name_vote.value AS name
FROM (
    SELECT entity, domain, set_aside, sources, (10 * sources + sum(defined + 2 * similarity))::INT AS score,
           any_value(vote) FILTER (field = 'name') AS name_vote,
           any_value(vote) FILTER (field = 'category') AS category_vote,
           any_value(vote) FILTER (field = 'phone') AS phone_vote,
           any_value(vote) FILTER (field = 'location') AS location_vote
    FROM $votes vote
    GROUP BY entity, domain, set_aside, sources
)
