SELECT domain, listing_phone, social_phone, website_phone FROM $linked_entities
