SELECT domain, social_name, listing_name, website_name FROM $linked_entities
