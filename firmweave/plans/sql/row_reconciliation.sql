WITH judged AS (
    SELECT *, count(DISTINCT source) FILTER (NOT set_aside) OVER (PARTITION BY domain) AS linked_sources
    FROM $source_rows
),
in_entities AS (SELECT source, count(*) AS entities FROM $members GROUP BY source)
SELECT source, count(is_valid) AS raw_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND set_aside) AS set_aside_rows,
       count(*) FILTER (is_valid AND NOT set_aside AND linked_sources > 1) AS matched_rows,
       count(*) FILTER (is_valid AND NOT set_aside AND linked_sources = 1) AS lone_rows,
       coalesce(max(in_entities.entities), 0) AS entities
FROM $source_names LEFT JOIN judged USING (source) LEFT JOIN in_entities USING (source)
GROUP BY source
