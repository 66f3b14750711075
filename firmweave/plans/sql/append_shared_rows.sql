SELECT domain, set_aside, bool_or(source = 'social') AS in_social, bool_or(source = 'listing') AS in_listing,
       bool_or(source = 'website') AS in_website, max(address) FILTER (source = 'listing') AS listing_address
FROM $members GROUP BY entity, domain, set_aside
