WITH covered AS (
    SELECT bool_or(source = 'social') AS in_social, bool_or(source = 'listing') AS in_listing,
           bool_or(source = 'website') AS in_website, count(*) AS row_count
    FROM $source_rows WHERE is_valid GROUP BY domain
)
SELECT in_social, in_listing, in_website, count(*) AS domains, sum(row_count)::BIGINT AS row_count,
       count(*) / (SELECT count(*) FROM covered) AS share
FROM covered GROUP BY in_social, in_listing, in_website
