SELECT domain, value AS phone, defined, similarity FROM $votes WHERE field = 'phone'
