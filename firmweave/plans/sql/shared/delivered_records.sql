-- The records of the accepted deliveries. A file is read as a sequence of pieces, and running counts of
-- its line ends and separators say to which record and field each piece belongs.
WITH pieces AS (
    SELECT file_id, source, header, separator, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(content, replace('"(?:\\"|[^"])*"|\r?\n|@|[^@\r\n]+', '@', separator)) AS found
        FROM $checked_files WHERE accepted
    )
),
in_lines AS (
    SELECT *, sum(ends_with(piece, chr(10))::INT) OVER (PARTITION BY file_id ORDER BY place) AS line FROM pieces
),
in_fields AS (
    SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY line)::INT - 1 AS record_no,
           1 + sum((piece = separator)::INT) OVER (PARTITION BY file_id, line ORDER BY place)::INT AS field_no,
           nullif(if(starts_with(piece, '"'), replace(piece[2:-2], '\"', '"'), piece), '') AS value
    FROM in_lines WHERE NOT ends_with(piece, chr(10))
)
SELECT file_id, record_no, source, len(header)::INT AS header_fields, max(field_no) AS record_fields,
       map_from_entries(list((header[field_no], value)) FILTER (
           piece <> separator AND list_position(header, header[field_no]) = field_no
       )) AS fields
FROM in_fields WHERE record_no > 0
GROUP BY file_id, record_no, source, header
