SELECT coalesce(s.domain, l.domain) AS domain, s.domain IS NOT NULL AS in_social, l.domain IS NOT NULL AS in_listing,
       COLUMNS(s.* EXCLUDE domain) AS 'social_\0', COLUMNS(l.* EXCLUDE domain) AS 'listing_\0'
FROM (SELECT * FROM social WHERE $valid_domain) s FULL JOIN $unique_key_rows l ON s.domain = l.domain
