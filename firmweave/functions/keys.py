"""Match key expressions. Two values match when their keys are equal; an empty key never matches."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from firmweave.functions.arrays import let
from firmweave.functions.text import fold, words

# Legal forms and stop words that do not help identify a company.
LEGAL_FORM_STOPWORDS = (
    "and",
    "co",
    "company",
    "gmbh",
    "inc",
    "incorporation",
    "limited",
    "ltd",
)

CATEGORY_SEPARATOR = "|"

# Java's regex engine matches an enumerated character class three times as fast as one made of ranges.
_NAME_KEY_STRIP_PATTERN = f"[^{string.ascii_letters}{string.digits}_ ]"


def name_words(name: Column) -> Column:
    """Return the sorted, distinct ASCII tokens of a name, with punctuation and legal forms removed.

    A token that is empty after cleaning, such as ``&``, is kept as an empty string. Trailing spaces produce no
    tokens, so a name of only spaces returns an empty array.
    """
    trimmed = rtrim(name)
    tokens = split(lower(regexp_replace(trimmed, _NAME_KEY_STRIP_PATTERN, "")), " ")
    filtered_tokens = sort_array(array_except(tokens, lit(list(LEGAL_FORM_STOPWORDS))))
    return when((trimmed == "") & (name != ""), array()).otherwise(filtered_tokens)


def word_set_key(sorted_words: Column) -> Column:
    """Concatenate words into a key, with a space after each so that only an empty array returns ''."""
    return concat_ws(" ", sorted_words, lit(""))


def name_key(name: Column) -> Column:
    """Build a name key that ignores word order, ASCII case, punctuation and legal forms. Null returns ''."""
    return word_set_key(name_words(name))


def multilingual_name_words(name: Column, legal_forms: Iterable[str] = ()) -> Column:
    """Return the sorted, distinct tokens of a name in any script, excluding the default and given legal forms."""
    stopwords = sorted({*LEGAL_FORM_STOPWORDS, *legal_forms})
    return sort_array(
        array_distinct(F.filter(words(name), lambda word: ~word.isin(stopwords)))
    )


def multilingual_name_key(name: Column, legal_forms: Iterable[str] = ()) -> Column:
    """Build a name key that also distinguishes names in non-Latin scripts."""
    return word_set_key(multilingual_name_words(name, legal_forms))


def phone_key(phone: Column | str) -> Column:
    """Remove everything except ASCII digits from a phone number."""
    return regexp_replace(phone, r"\D", "")


def international_phone_key(phone: Column, dial_code: Column) -> Column:
    """Build an international phone key: drop a leading ``00``, or replace a leading ``0`` with the dial code."""

    def to_international(digits: Column) -> Column:
        is_national = digits.startswith("0") & dial_code.isNotNull()
        return (
            when(digits.startswith("00"), substr(digits, lit(3)))
            .when(is_national, concat(dial_code, substr(digits, lit(2))))
            .otherwise(digits)
        )

    return let(phone_key(phone), to_international)


def postcode_key(postcode: Column | str) -> Column:
    """Return the lower-cased ASCII letters and digits of a postcode."""
    return lower(regexp_replace(postcode, r"\P{Alnum}", ""))


def country_key(location: Column) -> Column:
    """Build a match key from only the country of a (country, region) struct."""
    return fold(location["country"])


def country_and_region_key(location: Column) -> Column:
    """Build a composite key from a (country, region) struct. The key is empty if either field is blank."""
    country = fold(location["country"])
    region = fold(location["region"])
    length_prefixed_key = concat_ws(":", length(country), country, region)
    return when((country != "") & (region != ""), length_prefixed_key).otherwise("")


def split_distinct_labels(
    text: Column | str, separator: str = CATEGORY_SEPARATOR
) -> Column:
    """Split a delimited string into raw labels, preserving order and dropping exact duplicates."""
    return array_distinct(split(text, re.escape(separator)))


def category_keys(category: Column | str) -> Column:
    """Return the distinct, non-empty match keys of the labels in a category value."""
    return array_remove(
        array_distinct(transform(split_distinct_labels(category), fold)), ""
    )
