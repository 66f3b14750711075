-- The link keys of the columns "domain", "phone" and "name", in this order; null where one links nothing.
[
    if($valid_domain, domain, NULL),
    $phone_digits,
    if(list_max($name_words) <> '', array_to_string($name_words, ' '), NULL)
]
