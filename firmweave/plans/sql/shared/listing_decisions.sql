-- The deciding message of each listing.
SELECT * FROM listing_updates WHERE $valid_domain AND address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain, address ORDER BY changed_at DESC, update_id DESC) = 1
