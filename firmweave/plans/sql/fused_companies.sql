SELECT domain, category, country, region, phone, name, score FROM $scored_entities
