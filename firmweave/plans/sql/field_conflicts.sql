WITH members AS MATERIALIZED $members, candidates AS MATERIALIZED $candidates, ballots AS $ballots,
offers AS (SELECT entity, field, source, value || coalesce(' / ' || region, '') AS text FROM candidates)
SELECT v.domain, field, max(text) FILTER (o.source = 'social') AS social_value,
       max(text) FILTER (o.source = 'listing') AS listing_value,
       max(text) FILTER (o.source = 'website') AS website_value, concat_ws(' / ', v.value, v.region) AS chosen
FROM $tally v JOIN offers o USING (entity, field)
WHERE defined > 1 AND similarity = 0
GROUP BY entity, field, v.domain, v.value, v.region
