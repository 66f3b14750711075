SELECT domain, value AS name, defined, similarity FROM $votes WHERE field = 'name'
