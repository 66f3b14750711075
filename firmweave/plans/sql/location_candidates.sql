SELECT domain, website_country, website_region, listing_country, listing_region, social_country, social_region
FROM $linked_entities
