SELECT domain, field, concat_ws(' / ', value, region) AS value, source, similarity FROM $votes WHERE rule = 'agreed'
