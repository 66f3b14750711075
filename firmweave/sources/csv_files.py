"""Read source exports from CSV and write ranked results to CSV."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from firmweave.functions.text import strip
from firmweave.operators.frames import union_all
from firmweave.operators.ranking import sort_evenly
from firmweave.sources.catalog import Source
from firmweave.workspace import checkpoint, run_concurrently, first_line


def read_csv(
    spark: SparkSession, location: str | list[str], **options: str | bool
) -> DataFrame:
    """Read CSV with a header, keeping all columns as strings to preserve leading zeros. Empty fields become null.

    If ``location`` contains multiple files, a header that differs from the first fails the job, since
    that file's values would be read into the wrong columns.
    """
    return spark.read.options(
        **{"header": True, "enforceSchema": False, **options}
    ).csv(location)


def read_export(
    spark: SparkSession, location: str, source: Source, **options: str | bool
) -> DataFrame:
    """Read an export in its source's CSV dialect, resolving columns by name since their order can vary by file."""
    dialect = {"sep": source.separator, "multiLine": source.multiline} | options
    return union_all(
        source.bind(read_csv(spark, files, **dialect))
        for files in _group_files_by_header(spark, location)
    )


def write_sorted_csv(
    df: DataFrame,
    output_dir: str,
    order_by: Sequence[Column | str],
    single_file: bool = True,
) -> DataFrame:
    """Overwrite ``output_dir`` with sorted CSV, including a header, and return the rows as written.

    Strings are trimmed and null strings are written as ''. The rows are computed before the directory is
    overwritten, so an upstream failure leaves the previous output intact. The result is the sorted
    DataFrame with its partitioning preserved; the CSV is not read back.

    Args:
        single_file: If true, one task writes the sorted partitions to a single file. Otherwise each task
            writes a part file, ordered by file name. The sort is distributed in both cases.
    """
    sorted_df = sort_evenly(df, order_by)
    if single_file:
        sorted_df = checkpoint(sorted_df)
    (sorted_df.coalesce(1) if single_file else sorted_df).write.csv(
        output_dir, mode="overwrite", header=True
    )
    return sorted_df.withColumns(
        {name: strip(name) for name, dtype in df.dtypes if dtype == "string"}
    ).fillna("")


def _group_files_by_header(spark: SparkSession, location: str) -> list[list[str]]:
    """Return glob patterns for the files at ``location``, grouped by header. Grouping ignores empty files."""
    files = [unquote(file) for file in spark.read.text(location).inputFiles()]
    groups = defaultdict(list)
    if len(files) > 1:
        for file, header in zip(
            files,
            run_concurrently(
                spark, (partial(first_line, spark, file) for file in files)
            ),
        ):
            if header:
                groups[header].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file))
    return list(groups.values()) if len(groups) > 1 else [[location]]
