WITH keyed AS (
    SELECT *, list_value(*COLUMNS(*)) AS cells, $name_words AS words, lower(trim(address, $blanks)) AS street
    FROM listing
),
grouped AS (
    SELECT *, if($valid_domain AND list_max(words) <> '' AND street <> '',
                 ['place', domain, street] || words, ['row'] || cells) AS place
    FROM keyed
)
SELECT * EXCLUDE (cells, words, street, place), count(*) OVER (PARTITION BY place) AS copies
FROM grouped
QUALIFY row_number() OVER (
    PARTITION BY place ORDER BY list_count(cells) DESC, [coalesce('>' || cell, '') FOR cell IN cells]
) = 1
