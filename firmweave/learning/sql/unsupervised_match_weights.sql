WITH RECURSIVE sides AS MATERIALIZED (
    SELECT review_id, side, nullif($name_words, []) AS words, nullif($category_keys, []) AS labels,
           $phone_digits AS digits, nullif(regexp_extract(address, '[0-9]+'), '') AS house
    FROM (
        SELECT review_id, unnest([1, 2]) AS side, unnest([social_name, listing_name]) AS name,
               unnest([social_categories, listing_category]) AS category,
               unnest([social_phone, listing_phone]) AS phone, unnest([social_address, listing_address]) AS address
        FROM pair_reviews
    )
),
outcomes AS MATERIALIZED (
    SELECT review_id, unnest([1, 2, 3, 4]) AS field,
           unnest([a.words = b.words, list_has_any(a.labels, b.labels), a.digits = b.digits, a.house = b.house]) AS agrees
    FROM sides a JOIN sides b USING (review_id) WHERE a.side = 1 AND b.side = 2
),
weights (iteration, field, share, m, u) AS (
    SELECT 0, unnest([1, 2, 3, 4]), 0.1::DOUBLE, 0.9::DOUBLE, 0.1::DOUBLE
    UNION ALL
    SELECT iteration + 1, field, avg(g),
           (1 + sum(if(agrees, g, 0))) / (2 + sum(if(agrees IS NULL, 0, g))),
           (1 + sum(if(agrees, 1 - g, 0))) / (2 + sum(if(agrees IS NULL, 0, 1 - g)))
    FROM $match_chances WHERE iteration < 20 GROUP BY iteration, field
)
SELECT review_id, g AS match_probability FROM $match_chances WHERE iteration = 20 AND field = 1
