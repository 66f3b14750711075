SELECT domain, arg_min(source, source_rank) AS key_source, count(*)::INT AS sources
FROM $members JOIN $source_names USING (source) GROUP BY entity, domain
