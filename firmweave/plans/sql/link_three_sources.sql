WITH sites AS (SELECT * FROM (SELECT * RENAME (root_domain AS domain) FROM website) WHERE $valid_domain)
SELECT coalesce(p.domain, w.domain) AS domain, coalesce(in_social, false) AS in_social,
       coalesce(in_listing, false) AS in_listing, w.domain IS NOT NULL AS in_website,
       p.* EXCLUDE (domain, in_social, in_listing), COLUMNS(w.* EXCLUDE domain) AS 'website_\0'
FROM $link_two_sources p FULL JOIN sites w ON p.domain = w.domain
