SELECT unnest(['social', 'listing', 'website']) AS source, unnest([1, 2, 3]) AS source_rank
