-- Whether the column "domain" is well formed.
coalesce(regexp_full_match(
    domain,
    '(?:(?:(?:xn--|_)[a-z0-9-]{0,61}|[a-z0-9][a-z0-9-]{0,60})?[a-z0-9][.])*'
    || '(?:xn--)?(?:[a-z0-9][a-z0-9-]{0,60}|[a-z0-9-]{1,30}[.][a-z]{2,})'
), false)
