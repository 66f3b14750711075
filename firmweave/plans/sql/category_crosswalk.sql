WITH labels AS (
    SELECT source, domain, unnest($category_keys) AS key FROM $source_rows WHERE is_valid AND NOT set_aside
),
together AS (
    SELECT w.key AS website_key, l.key AS listing_key, count(DISTINCT domain) AS domains
    FROM labels w JOIN labels l USING (domain) WHERE w.source = 'website' AND l.source = 'listing' GROUP BY ALL
)
SELECT *, domains / sum(domains) OVER (PARTITION BY website_key) AS share,
       row_number() OVER (PARTITION BY website_key ORDER BY domains DESC, listing_key) = 1 AS is_best
FROM together
