"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests compare job output against them."""

STRIPPED_DOCUMENTS_SQL = r"""
    WITH lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS content
        FROM (
            SELECT doc_id, source, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
            FROM (SELECT *, string_split(text, chr(10)) AS pieces FROM documents)
        )
    ),
    boilerplate AS (
        SELECT source, content, true AS goes
        FROM lines JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) USING (source)
        WHERE content <> ''
        GROUP BY source, content, pages
        HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.02
    ),
    cleaned AS (
        SELECT
            doc_id,
            coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
            count(goes) AS removed_lines
        FROM lines LEFT JOIN boilerplate USING (source, content)
        GROUP BY doc_id
    )
    SELECT doc_id, source, cleaned.text, coalesce(removed_lines, 0) AS removed_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)
"""

ARCHIVED_PAGES_SQL = r"""
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
        FROM pages
    )
    SELECT
        page_id,
        strlen(payload) AS payload_bytes,
        array_to_string(
            ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1] FOR i IN range(32)], ''
        ) AS payload_digest,
        IF(page_id = original, 'response', 'revisit') AS record_type,
        nullif(original, page_id) AS refers_to
    FROM (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads)
"""

BENCHMARK_LEAKS_SQL = r"""
    WITH texts AS (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    ),
    shingles AS (
        SELECT DISTINCT
            side, id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
        FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts)
    ),
    items AS (SELECT id AS item_id, run, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item')
    SELECT
        id AS doc_id,
        item_id,
        count(*) / size AS containment,
        count(*)::INT AS shared_shingles,
        size::INT AS item_shingles
    FROM shingles JOIN items USING (run)
    WHERE side = 'document'
    GROUP BY id, item_id, size
    HAVING 5 * count(*) >= 4 * size
"""
