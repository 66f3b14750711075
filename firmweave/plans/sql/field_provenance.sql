SELECT domain, category, country, region, phone, name, score,
       name_vote.source AS name_source, name_vote.rule AS name_rule,
       category_vote.source AS category_source, category_vote.rule AS category_rule,
       phone_vote.source AS phone_source, phone_vote.rule AS phone_rule,
       location_vote.source AS location_source, location_vote.rule AS location_rule
FROM $scored_entities
