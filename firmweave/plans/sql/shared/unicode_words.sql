-- The words of the column "name" in any script, in order. DuckDB has NFC but not NFKC, so of the
-- compatibility characters only the no-break and ideographic spaces are mapped.
[
    word
    FOR word IN [
        regexp_replace(piece, '[^\pL\pN]', '', 'g')
        FOR piece IN regexp_split_to_array(lower(nfc_normalize(name)), '[\x00-\x20\x{a0}\x{3000}]')
    ]
    IF word <> ''
]
