SELECT domain, value AS country, region, defined, similarity FROM $votes WHERE field = 'location'
