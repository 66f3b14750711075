"""Domain validation that determines which rows are eligible for fusion, and repairs for common formatting errors."""

import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

from firmweave.functions.text import ascii_lower

# A domain is zero or more dot-terminated labels followed by a more permissive suffix.
LABEL = r"(?:(?:xn--|_)[a-z0-9-]{0,61}|[a-z0-9][a-z0-9-]{0,60})?[a-z0-9][.]"
DOMAIN_SUFFIX_PATTERN = (
    r"(?:xn--)?(?:[a-z0-9][a-z0-9-]{0,60}|[a-z0-9-]{1,30}[.][a-z]{2,})"
)

# The suffix contains at most one dot, so a label with another dot after it never needs backtracking.
# Matching those labels possessively prevents a JVM stack overflow on values with thousands of dots.
_FULL_DOMAIN_PATTERN = (
    rf"\A(?:(?=[^.]*+[.][^.]*+[.]){LABEL})*+(?:{LABEL})?{DOMAIN_SUFFIX_PATTERN}\z"
)

# Fast path: short alphanumeric tokens joined by single dots or hyphens are always valid and cover nearly all domains.
# Checking this first is several times faster, especially with the characters enumerated instead of given as ranges.
_ALPHANUMERIC_PATTERN = f"[{string.ascii_lowercase}{string.digits}]+"
_SIMPLE_DOMAIN_PATTERN = rf"\A{_ALPHANUMERIC_PATTERN}(?:[.-]{_ALPHANUMERIC_PATTERN})*\z"
_MAX_SIMPLE_DOMAIN_LENGTH = 61
# Fast path for repair: most values are already normalised.
_NORMALISED_HOST_PATTERN = (
    rf"\A(?!www[.])[{string.ascii_lowercase}{string.digits}.-]*+(?<![.])\z"
)


@cache
def is_valid_domain(column: str) -> Column:
    """Return whether the whole value is a valid domain, without trimming or case folding. Null is invalid."""
    domain = col(column)
    is_simple = (octet_length(domain) <= _MAX_SIMPLE_DOMAIN_LENGTH) & domain.rlike(
        _SIMPLE_DOMAIN_PATTERN
    )
    return domain.isNotNull() & (is_simple | domain.rlike(_FULL_DOMAIN_PATTERN))


def repair_domain(domain: Column) -> Column:
    """Extract the normalised host from a padded, mixed-case or URL-like value. Values without a host are unchanged."""
    cleaned = ascii_lower(regexp_replace(domain, r"[\x00-\x20]+", ""))
    host = rtrim(
        regexp_extract(cleaned, r"\A(?:https?://)?(?:www[.])?([^/?#:]*)", 1), lit(".")
    )
    is_normalised = domain.rlike(_NORMALISED_HOST_PATTERN)
    return when(~is_normalised & host.contains("."), host).otherwise(domain)
