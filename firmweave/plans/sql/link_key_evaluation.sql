WITH kinds (link_key, places) AS (VALUES ('domain', [1]), ('phone', [2]), ('name', [3]), ('any', [1, 2, 3])),
keyed AS MATERIALIZED (
    SELECT id, unnest($link_keys) AS key, unnest([1, 2, 3]) AS place
    FROM (SELECT *, row_number() OVER () AS id FROM $source_rows)
),
linked AS (
    SELECT DISTINCT link_key, a.id, b.id AS partner
    FROM keyed a JOIN keyed b USING (key, place)
    JOIN (SELECT link_key, unnest(places) AS place FROM kinds) USING (place)
    WHERE a.id <> b.id
),
counts AS (SELECT link_key, count(*) // 2 AS pairs, count(DISTINCT id) AS linked_rows FROM linked GROUP BY link_key),
sides AS (
    SELECT review_id, same_place, unnest([a_domain, b_domain]) AS domain, unnest([a_phone, b_phone]) AS phone,
           unnest([a_name, b_name]) AS name
    FROM row_reviews
),
judged AS (
    SELECT link_key, same_place, len([1 FOR place IN places IF keys[1][place] = keys[2][place]]) > 0 AS is_link
    FROM kinds
    LEFT JOIN (SELECT same_place, list($link_keys) AS keys FROM sides GROUP BY review_id, same_place) ON true
),
verdicts AS (
    SELECT link_key, count(*) FILTER (is_link AND same_place) AS true_links,
           count(*) FILTER (is_link AND NOT same_place) AS false_links,
           count(*) FILTER (NOT is_link AND same_place) AS missed_links
    FROM judged GROUP BY link_key
)
SELECT link_key, coalesce(pairs, 0) AS pairs, coalesce(linked_rows, 0) AS linked_rows,
       true_links, false_links, missed_links,
       true_links / nullif(true_links + false_links, 0) AS link_precision,
       true_links / nullif(true_links + missed_links, 0) AS link_recall
FROM verdicts LEFT JOIN counts USING (link_key)
