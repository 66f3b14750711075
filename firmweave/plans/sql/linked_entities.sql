WITH entities AS (
    SELECT entity, domain, set_aside, any_value(m) FILTER (source = 'social') AS s,
           any_value(m) FILTER (source = 'listing') AS l, any_value(m) FILTER (source = 'website') AS w
    FROM (
        SELECT * REPLACE (if(region IS NULL, NULL, country) AS country, if(country IS NULL, NULL, region) AS region)
        FROM $members
    ) m
    GROUP BY entity, domain, set_aside
)
SELECT domain, set_aside,
       s.source IS NOT NULL AS in_social, l.source IS NOT NULL AS in_listing, w.source IS NOT NULL AS in_website,
       s.name AS social_name, l.name AS listing_name, w.name AS website_name,
       s.category AS social_category, l.category AS listing_category, w.category AS website_category,
       s.phone AS social_phone, l.phone AS listing_phone, w.phone AS website_phone,
       s.country AS social_country, l.country AS listing_country, w.country AS website_country,
       s.region AS social_region, l.region AS listing_region, w.region AS website_region
FROM entities
