SELECT domain, value AS category, defined, similarity FROM $votes WHERE field = 'category'
