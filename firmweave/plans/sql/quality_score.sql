SELECT domain, sources,
       name_vote.defined AS name_defined, name_vote.similarity AS name_similarity,
       category_vote.defined AS category_defined, category_vote.similarity AS category_similarity,
       phone_vote.defined AS phone_defined, phone_vote.similarity AS phone_similarity,
       location_vote.defined AS location_defined, location_vote.similarity AS location_similarity,
       score
FROM $scored_entities
