-- The distinct messages of all feeds under common column names.
SELECT DISTINCT *, $valid_domain AS is_valid FROM (
    SELECT 'social' AS source, update_id, change_type, changed_at, received_at, domain, '' AS branch, address,
           name, phone
    FROM social_updates
    UNION ALL
    SELECT 'listing', update_id, change_type, changed_at, received_at, domain, address, address, name, phone
    FROM listing_updates
    UNION ALL
    SELECT 'website', update_id, change_type, changed_at, received_at, root_domain, '', NULL,
           coalesce(nullif(legal_name, ''), site_name), phone
    FROM website_updates
)
