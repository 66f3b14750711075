-- The deciding message of each website record.
SELECT * EXCLUDE domain FROM (SELECT *, root_domain AS domain FROM website_updates) WHERE $valid_domain
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY changed_at DESC, update_id DESC) = 1
