"""Parse CSV deliveries stored in a table with one complete file per row.

The table has ``file_id``, ``source`` and ``content``. Every file has its own header, which Spark's CSV
reader cannot handle, so files are parsed into records and fields with column expressions instead. The
expressions select the CSV dialect per row, so a single scan covers all sources.
"""

import re
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from firmweave.functions.arrays import let
from firmweave.functions.text import ascii_lower, null_if_empty
from firmweave.operators.frames import evaluate_once, sql
from firmweave.operators.membership import rows_without_keys
from firmweave.operators.skew import ensure_parallelism, with_group_aggregates
from firmweave.sources.catalog import ALL_COLUMNS, SOURCES, Source
from firmweave.workspace import stage_unless_small

DELIVERIES_TABLE = "export_files"
DELIVERY_SCHEMA = (
    "file_id bigint, source string, delivered_at timestamp, content string"
)

# Matches the contents of a quoted field, where a backslash escapes a following quote.
_QUOTED_TEXT_PATTERN = r'(?:[^"\\]++|\\"?+)*+'
_DEFAULT_SEPARATOR = ","


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Validate each file's header, adding ``header``, ``accepted``, ``missing_columns`` and ``extra_columns``.

    A file is accepted when its header contains each column of its source exactly once, ignoring order and
    ASCII case. For an unknown source, ``missing_columns`` and ``extra_columns`` are null.
    """
    expected = _by_source(_get_columns)
    header = col("header")
    missing = F.filter(
        expected, lambda column: size(header) - size(array_remove(header, column)) != 1
    )
    extra = F.filter(header, lambda name: ~array_contains(expected, name))
    return (
        files_df.withColumn("header", evaluate_once(_parse_header()))
        .withColumn("missing_columns", array_join(missing, ","))
        .withColumn("extra_columns", when(expected.isNotNull(), size(extra)))
        .withColumn("accepted", col("missing_columns").eqNullSafe(""))
    )


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by source and content, keeping the lowest ``file_id``.

    Only digests and ids are grouped, which avoids shuffling file contents.
    """
    digests_df = files_df.selectExpr(
        "file_id", "source", "sha2(content, 256) AS digest"
    )
    digests_df = stage_unless_small(digests_df, "digests")
    with_first_id_df = with_group_aggregates(
        digests_df, ["source", "digest"], first_id=F.min("file_id")
    )
    duplicates_df = stage_unless_small(
        with_first_id_df.where("file_id > first_id").select("file_id"), "repeats"
    )
    return rows_without_keys(files_df, duplicates_df)


def split_records(files_df: DataFrame, *file_columns: str) -> DataFrame:
    """Split accepted files into rows of ``file_id``, ``source``, ``file_columns``, ``record_no`` and raw ``fields``.

    Records are numbered from 1 within each file, excluding the header and empty lines. Each row also has
    ``header_fields`` (the header's field count) and ``places`` (the zero-based header index of each column in
    ``ALL_COLUMNS``, or -1 if absent).
    """
    partitioned_df = ensure_parallelism(
        files_df.select("file_id", "source", *file_columns, "content"), "file_id"
    )
    accepted_df = validate_headers(partitioned_df).where("accepted")
    layout_exprs = sql(
        "size(header) AS header_fields",
        f"transform(array{ALL_COLUMNS}, name -> int(array_position(header, name)) - 1) AS places",
    )
    passthrough_columns = (
        "file_id",
        "source",
        *file_columns,
        "header_fields",
        "places",
    )
    return (
        accepted_df.select("*", *layout_exprs)
        .select(
            *passthrough_columns,
            posexplode(_by_source(_parse_records)).alias("record_no", "record"),
        )
        .where("record_no > 0")
        .select(
            *passthrough_columns, "record_no", _by_source(_parse_fields).alias("fields")
        )
    )


def read_mixed_records(files_df: DataFrame, *file_columns: str) -> DataFrame:
    """Parse accepted files into records with the combined schema of all sources.

    The output has ``file_id``, ``source``, any ``file_columns`` and ``record_no``, followed by ``ALL_COLUMNS``.
    Short records are padded with nulls and long ones are truncated. Empty fields, quoted or not, become null.
    """
    values = transform(
        "fields", lambda field: null_if_empty(replace(field, lit('\\"'), lit('"')))
    )
    column_exprs = (
        f"get(values, places[{index}]) AS `{column}`"
        for index, column in enumerate(ALL_COLUMNS)
    )
    records_df = split_records(files_df, *file_columns).withColumn("values", values)
    return records_df.selectExpr(
        "file_id", "source", *file_columns, "record_no", *column_exprs
    )


def select_source_records(mixed_df: DataFrame, source: Source) -> DataFrame:
    """Filter mixed records to one source and select ``file_id`` and that source's columns."""
    return mixed_df.where(col("source") == source.name).select(
        "file_id", *source.columns
    )


def read_records(files_df: DataFrame, source: Source) -> DataFrame:
    """Read records from one source's accepted files. Other sources' files are filtered out during the scan."""
    return select_source_records(read_mixed_records(files_df), source)


@cache
def _by_source(value: Callable[[Source], object]) -> Column:
    """Select the literal or expression that ``value`` returns for each row's source, or null if it is unknown."""
    return coalesce(
        *(when(col("source") == source.name, lit(value(source))) for source in SOURCES)
    )


def _get_columns(source: Source) -> list[str]:
    return list(source.columns)


@cache
def _parse_header() -> Column:
    """Parse the first line of ``content`` into lowercase column names without enclosing quotes."""
    first_line = substring_index(substring_index("content", "\r\n", 1), "\n", 1)
    separator = coalesce(
        _by_source(lambda source: source.separator), lit(_DEFAULT_SEPARATOR)
    )

    def parse_column_names(line: Column) -> Column:
        raw_names = when(line != "", split(ascii_lower(line), separator)).otherwise(
            array()
        )
        return transform(
            raw_names, lambda name: regexp_replace(name, r'(?s)\A"(.*)"\z', "$1")
        )

    return let(first_line, parse_column_names)


def _parse_records(source: Source) -> Column:
    """Split ``content`` into non-empty records, starting with the header."""
    if not source.multiline:
        return array_remove(split("content", r"\r?\n"), "")
    separator = re.escape(source.separator)
    # A field may start with quoted text containing separators or newlines. It ends at the next separator or line end.
    field_pattern = (
        rf'(?:"{_QUOTED_TEXT_PATTERN}")?+(?:[^{separator}\r\n]++|\r(?!\n))*+'
    )
    return regexp_extract_all(
        "content",
        lit(rf"(?!\r?\n|\z){field_pattern}(?:{separator}{field_pattern})*+"),
        0,
    )


def _parse_fields(source: Source) -> Column:
    """Split ``record`` into fields and strip their enclosing quotes. Inner quotes remain escaped."""
    separator = re.escape(source.separator)
    # Capture the quoted text after an opening quote; otherwise capture everything up to the next separator.
    field_pattern = rf'"?+((?<="){_QUOTED_TEXT_PATTERN}|[^{separator}]*+)[^{separator}]*+{separator}'
    return regexp_extract_all(
        concat("record", lit(source.separator)), lit(field_pattern), 1
    )
