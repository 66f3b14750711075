"""Text normalisation shared by all match keys."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

# Space and all control characters below it (U+0000 to U+0020). Non-breaking spaces are not trimmed.
TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return trim(text, lit(TRIM_CHARS))


def fold(text: Column | str) -> Column:
    """Trim and lower-case text. Labels and place names are compared in this form."""
    return lower(strip(text))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case only A to Z, so that non-ASCII letters are never mapped to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_filled(text: Column) -> Column:
    """Return whether the text is neither null nor empty. Whitespace counts as content."""
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, so that they never match in joins and are ignored by aggregates."""
    return nullif(text, lit(""))


def normalise_unicode(text: Column, split_accents: bool = False) -> Column:
    """Normalise text to NFKC, or to NFKD if ``split_accents`` is set, using the ICU library bundled with Spark."""
    method = "decompose" if split_accents else "compose"
    normalised = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit(method), text, lit(True)
    )
    is_ascii = octet_length(text) == length(text)
    return when(~is_ascii, normalised).otherwise(text)


def words(text: Column, keep_accents: bool = True) -> Column:
    """Tokenise text in any script into normalised, lower-case alphanumeric words, preserving order."""
    lowered = lower(normalise_unicode(text, split_accents=not keep_accents))
    cleaned = regexp_replace(lowered, r"[^\x00-\x20\p{L}\p{N}]+", "")
    return array_remove(split(cleaned, r"[\x00-\x20]+"), "")


def shape(text: Column | str) -> Column:
    """Return a value's format mask, replacing each ASCII digit with ``9`` and each ASCII letter with ``a``."""
    replacements = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, replacements)
