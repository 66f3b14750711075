SELECT domain, social_category, listing_category, website_category FROM $linked_entities
