SELECT domain, field, concat_ws(' / ', value, region) AS value, rule, defined, similarity FROM $votes
