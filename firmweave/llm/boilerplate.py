"""Remove boilerplate lines that a site repeats on many of its pages, such as menus, footers and notices.

Line frequency is computed per host, so a small site's footer is removed while a sentence that is merely common
across the web is kept. Only line hashes are counted, with map-side partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    pmod,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
)

from firmweave.llm.columns import restore_columns, set_aside
from firmweave.operators.skew import look_up
from firmweave.workspace import stage

MAX_RATIO = 0.02
MIN_PAGES = 5

# Each host's boilerplate hashes are split into this many buckets, so that a lookup only scans one bucket.
_NUM_HASH_BUCKETS = 256
_WHITESPACE_CHARS = " \t\r\x0b\x0c\xa0"


def url_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if the URL is malformed."""
    return lower(try_parse_url(url, lit("HOST")))


def find_boilerplate_lines(
    pages_df: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each ``host``'s boilerplate as ``line_hash``, ``pages`` count and ``ratio`` of the host's total pages."""
    host_text_df = pages_df.select(host.alias("host"), "text").where("host IS NOT NULL")
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    occurrences_df = host_text_df.select(
        "host", explode(hashes).alias("line_hash")
    ).where("line_hash IS NOT NULL")
    line_counts_df = occurrences_df.groupBy("host", "line_hash").agg(
        count("*").alias("pages")
    )
    repeated_df = stage(
        line_counts_df.where(col("pages") >= min_pages), "repeated-lines"
    )
    host_counts_df = host_text_df.groupBy("host").agg(count("*").alias("host_pages"))
    large_hosts_df = stage(
        host_counts_df.where(col("host_pages") >= min_pages), "host-pages"
    )
    ratios_df = look_up(repeated_df, large_hosts_df, ["host"], "inner").withColumn(
        "ratio", expr("pages / host_pages")
    )
    return ratios_df.where(col("ratio") > max_ratio).drop("host_pages")


def remove_boilerplate(
    pages_df: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove from each ``text`` the lines that appear on more than ``max_ratio`` of its host's pages.

    Lines are split on line feeds and trimmed before comparison. A line is counted once per page, and every occurrence
    of a boilerplate line on that host is removed. Blank lines and lines exactly at the ratio are kept.

    Every row counts as a page and is returned, including duplicates and rows with null or empty text. Null text stays
    null, and pages with a null host are unchanged. Empty input returns no rows.

    Args:
        host: Expression that identifies a page's site, such as ``url_host("url")``.
        min_pages: Lines on fewer pages are kept regardless of ratio. Otherwise a two-page site would lose all its text.

    Returns:
        All input columns, with the cleaned ``text`` and a ``removed_lines`` count that overwrites any existing column
        of that name.
    """
    boilerplate_df = find_boilerplate_lines(pages_df, host, max_ratio, min_pages)
    # The collected lists are bounded: a host has fewer than (average lines per page / max_ratio) boilerplate lines.
    host_lookup_df = (
        boilerplate_df.groupBy("host", _hash_bucket(col("line_hash")).alias("shelf"))
        .agg(collect_list("line_hash").alias("hashes"))
        .groupBy("host")
        .agg(
            map_from_entries(collect_list(struct("shelf", "hashes"))).alias(
                "boilerplate"
            )
        )
    )

    def should_keep(line: Column) -> Column:
        line_hash = _line_hash(line)
        return ~array_contains(
            col("boilerplate")[_hash_bucket(line_hash)], line_hash
        ).eqNullSafe(True)

    cleaned_df = (
        look_up(
            set_aside(pages_df, host=host),
            stage(host_lookup_df, "boilerplate"),
            ["host"],
        )
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("kept", F.filter("lines", should_keep))
    )
    removed_count = coalesce(array_size("lines") - array_size("kept"), lit(0)).cast(
        "long"
    )
    return restore_columns(
        cleaned_df, text=array_join("kept", "\n"), removed_lines=removed_count
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    content = trim(line, lit(_WHITESPACE_CHARS))
    return when(content != "", xxhash64(content))


def _hash_bucket(line_hash: Column) -> Column:
    return pmod(line_hash, lit(_NUM_HASH_BUCKETS))
