-- The distinct keys of the labels in the column "category".
list_distinct([
    lower(trim(label, $blanks)) FOR label IN string_split(category, '|') IF trim(label, $blanks) <> ''
])
