"""Column profiling for any table of string columns. Each function returns one or more rows per ``column_name``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, length, lit, posexplode

from firmweave.functions.text import shape
from firmweave.operators.frames import sql, build_summary_table, union_all
from firmweave.operators.ranking import top_per_group

# An ASCII decimal number with optional surrounding whitespace. A plain cast would also accept "NaN", "1d" and "0x1p3".
_NUMBER_PATTERN = (
    r"\A[\x00-\x20]*+[+-]?(?:\d++(?:[.]\d*+)?|[.]\d++)(?:[eE][+-]?\d++)?[\x00-\x20]*+\z"
)

# Longer values are counted by their 32-byte SHA-256 digest, which cannot collide with a shorter, unhashed value.
_MAX_UNHASHED_VALUE_BYTES = 31
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def summarise(df: DataFrame) -> DataFrame:
    """Compute row and non-null counts, min and max, and the mean and standard deviation of numeric values.

    Only one row per task is shuffled.
    """

    def build_aggregates(column: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "non_null": f"count(`{column}`)",
            "min_value": f"min(`{column}`)",
            "max_value": f"max(`{column}`)",
            "mean": f"avg(`{column} as number`)",
            "stddev": f"stddev_samp(`{column} as number`)",
        }

    numeric_exprs = (
        f"{_parse_number_sql(column)} AS `{column} as number`" for column in df.columns
    )
    return _aggregate_per_column(
        df.selectExpr("*", *numeric_exprs), df.columns, build_aggregates
    )


def describe(df: DataFrame) -> DataFrame:
    """Return the output of ``summarise`` with an exact ``distinct_values`` count after ``non_null``."""
    summary_df = summarise(df)
    count_cols = summary_df.columns[:3]
    stat_cols = summary_df.columns[3:]
    return summary_df.join(count_distinct(df), "column_name").select(
        *count_cols, "distinct_values", *stat_cols
    )


def count_distinct(df: DataFrame) -> DataFrame:
    """Count each column's non-null ``distinct_values`` exactly, shuffling at most 32 bytes per value."""

    def build_aggregates(column: str) -> dict[str, str]:
        return {
            "distinct_values": f"count_if(column_number = {df.columns.index(column)})"
        }

    dedup_key = f"IF(octet_length(value) > {_MAX_UNHASHED_VALUE_BYTES}, unhex(sha2(value, 256)), binary(value))"
    distinct_df = (
        _unpivot_columns(df)
        .where("value IS NOT NULL")
        .selectExpr("column_number", dedup_key)
        .distinct()
    )
    return _aggregate_per_column(distinct_df, df.columns, build_aggregates)


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute each column's ``non_null`` count and HyperLogLog ``distinct_estimate``. Only sketches are shuffled."""

    def build_aggregates(column: str) -> dict[str, str]:
        # Hash first, because the sketch ignores empty strings.
        hash_expr = f"IF(`{column}` IS NOT NULL, xxhash64(`{column}`), NULL)"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS}))"
        return {"non_null": f"count(`{column}`)", "distinct_estimate": estimate}

    return _aggregate_per_column(df, df.columns, build_aggregates)


def length_percentiles(
    df: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of each column's value lengths, such as ``p50``, and the ``max_length``.

    Lengths are small integers, so their histogram is as compact as a quantile sketch while still being exact.
    """
    lengths = (
        _unpivot_columns(df)
        .select("column_number", length("value").alias("length"))
        .dropna()
    )
    histogram = union_all(
        [lengths.groupBy("column_number", "length").count(), _build_column_index(df)]
    )
    window = Window.partitionBy("column_number")
    cumulative_df = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("length")),
            "total": F.sum("count").over(window),
        }
    )
    percentiles = (
        f"min(length) FILTER (WHERE 100 * so_far >= {p} * total) AS p{p}"
        for p in percents
    )
    aggregates = sql(*percentiles, "max(length) AS max_length")
    return (
        cumulative_df.groupBy("column_number")
        .agg(_column_name(df), *aggregates)
        .drop("column_number")
    )


def count_values(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-null ``value`` in each column."""
    counts_df = (
        _unpivot_columns(df)
        .where("value IS NOT NULL")
        .groupBy("column_number", "value")
        .count()
    )
    return counts_df.select(_column_name(df), "value", col("count").alias("row_count"))


def top_values(df: DataFrame, limit: int) -> DataFrame:
    """Return each column's most frequent values with their ``position``. Ties go to the smaller value."""
    return top_per_group(
        count_values(df), ["column_name"], [desc("row_count"), "value"], limit
    )


def value_shapes(df: DataFrame) -> DataFrame:
    """Count rows and distinct values per column and ``shape``, with the smallest value as the ``example``."""
    return (
        count_values(df)
        .groupBy("column_name", shape("value").alias("shape"))
        .agg(
            *sql(
                "sum(row_count) AS row_count",
                "count(*) AS distinct_values",
                "min(value) AS example",
            )
        )
    )


def _parse_number_sql(column: str) -> str:
    """Build SQL that parses a string column as a finite number, or returns null."""
    value = f"try_cast(`{column}` AS DOUBLE)"
    # Most strings start with a character that sorts after the digits, so the comparison short-circuits the regex.
    return f"IF(`{column}` < ':' AND `{column}` RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('inf'), {value}, NULL)"


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell. Columns are identified by index, which is cheaper to hash and shuffle."""
    return df.select(posexplode(array(*df.columns)).alias("column_number", "value"))


def _build_column_index(df: DataFrame) -> DataFrame:
    """Return one row per column, so that columns with no values still appear in the output."""
    return df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS column_number"
    )


def _column_name(df: DataFrame) -> Column:
    return lit(df.columns)[col("column_number")].alias("column_name")


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_fn: Callable[[str], dict[str, str]]
) -> DataFrame:
    return build_summary_table(
        df, ({"column_name": f"'{column}'"} | agg_fn(column) for column in columns)
    )
