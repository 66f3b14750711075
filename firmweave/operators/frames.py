"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, sha2, struct, to_json, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def record(**columns: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*alias_columns(**columns))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs within a ``select``, producing one row per struct with its fields as columns."""
    return inline(array(*records))


def evaluate_once(expr: Column) -> Column:
    """Prevent the optimiser from inlining an expensive ``select`` expression into each downstream filter."""
    return explode(array(expr))


def sql(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, so that ``agg`` can be written like ``selectExpr``."""
    return [F.expr(expression) for expression in expressions]


def build_summary_table(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Compute a small summary table in one pass. Every row is present even if the input is empty.

    Args:
        row_specs: One mapping per output row, from column name to a SQL literal or an aggregate over all of ``df``.
    """
    row_exprs = (
        ", ".join(f"{expr} AS `{name}`" for name, expr in spec.items())
        for spec in row_specs
    )
    summary_df = df.selectExpr(
        f"array({', '.join(f'struct({fields})' for fields in row_exprs)}) AS report"
    )
    return summary_df.selectExpr("inline(report)")


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Aggregate to a struct of the value with the highest count and that count. Ties go to the smallest value."""
    best = f"min(struct(-`{count_col}` AS rarity, `{value_col}`))"
    return F.expr(
        f"struct({best}.`{value_col}` AS `{value_col}`, -{best}.rarity AS `{count_col}`)"
    )


def row_digest(*columns: str) -> Column:
    """Return a SHA-256 digest of the columns, to shuffle in place of their values. Null differs from any string."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted parameters, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )
