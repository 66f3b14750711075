SELECT unnest(['name', 'category', 'phone', 'location']) AS field
