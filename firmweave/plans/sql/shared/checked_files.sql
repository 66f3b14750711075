-- Each delivery with its header and what is wrong with that.
WITH split AS (
    SELECT *, if(source = 'website', ';', ',') AS separator, regexp_split_to_array(content, '\r?\n')[1] AS line
    FROM export_files LEFT JOIN $source_columns USING (source)
),
headed AS (
    SELECT *, if(line = '', [], [
        translate(regexp_replace(name, '(?s)\A"(.*)"\z', '\1'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR name IN string_split(line, separator)
    ]) AS header
    FROM split
),
compared AS (
    SELECT *, [wanted FOR wanted IN expected IF len([1 FOR name IN header IF name = wanted]) <> 1] AS missing,
           [name FOR name IN header IF NOT list_contains(expected, name)] AS extra
    FROM headed
)
SELECT file_id, source, content, separator, header, coalesce(len(missing) = 0, false) AS accepted,
       if(expected IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_columns,
       if(expected IS NULL, NULL, len(extra))::INT AS extra_columns
FROM compared
