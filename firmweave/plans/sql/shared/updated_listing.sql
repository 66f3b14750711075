SELECT * FROM listing ANTI JOIN $listing_decisions USING (domain, address)
UNION ALL BY NAME
SELECT * FROM $listing_decisions WHERE change_type <> 'delete'
