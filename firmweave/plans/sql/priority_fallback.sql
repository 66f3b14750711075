SELECT domain, field, concat_ws(' / ', value, region) AS value, source, defined FROM $votes WHERE rule = 'trusted'
