-- One row for each entity and each source row in it.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM $source_rows WHERE is_valid),
linkable AS (SELECT source, domain, row_id FROM numbered WHERE NOT set_aside),
entities AS (
    SELECT [s.row_id, l.row_id, w.row_id] AS row_ids
    FROM (SELECT DISTINCT domain FROM linkable) d
    LEFT JOIN linkable s ON s.domain = d.domain AND s.source = 'social'
    LEFT JOIN linkable l ON l.domain = d.domain AND l.source = 'listing'
    LEFT JOIN linkable w ON w.domain = d.domain AND w.source = 'website'
    UNION ALL
    SELECT [row_id] FROM numbered WHERE set_aside
)
SELECT entity, numbered.*
FROM (SELECT row_ids::VARCHAR AS entity, unnest(row_ids) AS row_id FROM entities)
JOIN numbered USING (row_id)
