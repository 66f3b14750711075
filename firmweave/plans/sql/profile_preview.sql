WITH ordered AS (
    SELECT 'social' AS source, *, list_value(*COLUMNS(*)) AS cells FROM social
    UNION ALL BY NAME
    SELECT 'listing' AS source, *, list_value(*COLUMNS(*)) AS cells FROM listing
    UNION ALL BY NAME
    SELECT 'website' AS source, *, list_value(*COLUMNS(*)) AS cells, root_domain AS domain FROM website
)
SELECT * EXCLUDE cells REPLACE (if(source = 'website', NULL, domain) AS domain)
FROM (
    SELECT * FROM ordered WHERE $valid_domain
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY domain, [coalesce('>' || cell, '') FOR cell IN cells]) <= 20
)
