SELECT * EXCLUDE (change_type, received_at) FROM $listing_decisions WHERE change_type <> 'delete'
