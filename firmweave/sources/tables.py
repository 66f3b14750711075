"""Read the source tables and filter, align or union them as a collection."""

from __future__ import annotations

from collections.abc import Callable, ItemsView, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from firmweave.functions.domains import is_valid_domain
from firmweave.operators.frames import union_all
from firmweave.sources.catalog import SOURCE_NAMES, SOURCES, Source
from firmweave.workspace import run_concurrently


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source table and validate that it has the required columns."""
    return source.bind(read_table(spark, data_dir, source.name))


def with_valid_domain(source: Source, rows: DataFrame) -> DataFrame:
    """Filter a source to rows with a valid domain."""
    return rows.where(is_valid_domain(source.domain))


def source_bitmask() -> Column:
    """Aggregate ``source`` into a bitmask of the sources present, which is much cheaper than a distinct count."""
    cases = " ".join(
        f"WHEN '{name}' THEN {1 << index}" for index, name in enumerate(SOURCE_NAMES)
    )
    return expr(f"bit_or(CASE source {cases} END)")


class SourceTables:
    """A collection of DataFrames keyed by source, each with its own schema."""

    def __init__(self, tables: Mapping[Source, DataFrame]):
        self._tables = dict(tables)

    @classmethod
    def of(
        cls, social: DataFrame, listing: DataFrame, website: DataFrame
    ) -> SourceTables:
        """Build the collection from three DataFrames, validating that each has the required columns."""
        return cls(
            {
                source: source.bind(df)
                for source, df in zip(SOURCES, (social, listing, website))
            }
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *sources: Source) -> SourceTables:
        """Read the given sources from a directory of Parquet tables. Defaults to all sources."""
        sources = sources or SOURCES
        tables = run_concurrently(
            spark, (partial(read_source, spark, data_dir, source) for source in sources)
        )
        return cls(dict(zip(sources, tables)))

    @classmethod
    def unstack(cls, df: DataFrame) -> SourceTables:
        """Split a DataFrame of aligned rows by its ``source`` column."""
        return cls(
            {
                source: df.where(f"source = '{source.name}'").drop("source")
                for source in SOURCES
            }
        )

    def __getitem__(self, source: Source) -> DataFrame:
        return self._tables[source]

    def items(self) -> ItemsView[Source, DataFrame]:
        """Return the (source, DataFrame) pairs."""
        return self._tables.items()

    def transform(self, func: Callable[[Source, DataFrame], DataFrame]) -> SourceTables:
        """Apply ``func`` to each source's DataFrame."""
        return SourceTables({source: func(source, df) for source, df in self.items()})

    def run(self, action: Callable[[Source, DataFrame], DataFrame]) -> SourceTables:
        """Like ``transform``, but process the sources concurrently. Intended for actions that write."""
        spark = next(iter(self._tables.values())).sparkSession
        results = run_concurrently(
            spark, (partial(action, source, df) for source, df in self.items())
        )
        return SourceTables(dict(zip(self._tables, results)))

    def where(self, condition: Column | str) -> SourceTables:
        """Filter each table by a condition on columns common to all of them."""
        return self.transform(lambda _, rows: rows.where(condition))

    def valid(self) -> SourceTables:
        """Filter each table to rows with a valid domain."""
        return self.transform(with_valid_domain)

    def aligned(self, *fields: str) -> SourceTables:
        """Select ``fields`` from each table, aliased to their common names."""
        return self.transform(lambda source, rows: source.align(rows, *fields))

    def per_source(self, func: Callable[[Source, DataFrame], DataFrame]) -> DataFrame:
        """Apply ``func`` to each source and union the results with a leading ``source`` column."""
        return union_all(
            func(source, df).selectExpr(f"'{source.name}' AS source", "*")
            for source, df in self.items()
        )

    def stacked(self, *fields: str, keep: tuple[str, ...] = ()) -> DataFrame:
        """Union all tables, selecting ``source``, the common ``fields`` and the ``keep`` columns."""
        return self.per_source(
            lambda source, rows: source.align(rows, *fields, keep=keep)
        )
