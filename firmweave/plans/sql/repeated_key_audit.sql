WITH counted AS (
    SELECT domain, count(*) FILTER (source = 'social') AS social_rows,
           count(*) FILTER (source = 'listing') AS listing_rows, count(*) FILTER (source = 'website') AS website_rows
    FROM $source_rows WHERE is_valid GROUP BY domain
)
SELECT *, (SELECT count(*) FROM (SELECT DISTINCT * FROM social) s WHERE s.domain = c.domain) AS social_versions,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM website) w WHERE w.root_domain = c.domain) AS website_versions,
       greatest(social_rows, 1) * greatest(website_rows, 1) AS linked_records
FROM counted c WHERE social_rows > 1 OR website_rows > 1
