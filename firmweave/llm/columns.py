"""Column helpers shared by the operators: word tokenization and pass-through of the caller's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract_all, struct

# All text similarity comparisons define a word as a lowercased run of letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Absorbs rounding error when a float product is compared with a count, so a value exactly at a threshold meets it.
FLOAT_TOLERANCE = 1e-9


def extract_normalised_words(text: Column | str) -> Column:
    """Tokenize a text into lowercase words, dropping punctuation and whitespace. Null returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def set_aside(df: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Pack all original columns into a ``row`` struct to avoid name collisions, and add ``working_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def restore_columns(df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_columns``, replacing original columns of the same name in place."""
    names = df.schema["row"].dataType.names
    original_columns = {
        name.lower() if name.lower() in result_columns else name: col("row")[name]
        for name in names
    }
    return df.select(
        *(
            column.alias(name)
            for name, column in (original_columns | result_columns).items()
        )
    )
