-- What each of the "members" offers for each field, with its place in ballot order and in trust order.
SELECT entity, domain, set_aside, source, field, value, second AS region,
       list_position(ballot_order, source) AS ballot_rank, list_position(trust_order, source) AS trust_rank,
       coalesce(value <> '' AND second IS DISTINCT FROM '', false) AS is_defined
FROM (
    SELECT *, 'name' AS field, name AS value, NULL::VARCHAR AS second,
           ['social', 'listing', 'website'] AS ballot_order, ['social', 'listing', 'website'] AS trust_order
    FROM members
    UNION ALL
    SELECT *, 'category', category, NULL, ['social', 'listing', 'website'], ['social', 'listing', 'website']
    FROM members
    UNION ALL
    SELECT *, 'phone', phone, NULL, ['listing', 'social', 'website'], ['listing', 'social', 'website']
    FROM members
    UNION ALL
    SELECT *, 'location', if(region IS NULL, NULL, country), if(country IS NULL, NULL, region),
           ['website', 'listing', 'social'], ['social', 'listing', 'website']
    FROM members
)
