-- Legal forms and filler words that no name key holds.
['and', 'co', 'company', 'gmbh', 'inc', 'incorporation', 'limited', 'ltd']
