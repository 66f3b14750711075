-- The deciding message of each social record.
SELECT * FROM social_updates WHERE $valid_domain
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY changed_at DESC, update_id DESC) = 1
