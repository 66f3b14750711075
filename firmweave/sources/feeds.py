"""Read and deduplicate the sources' change data capture (CDC) feeds.

Each message is a full-record upsert or a delete. Messages may be replayed, late or out of order, so
a record's current version is the message with the greatest ``changed_at``, then ``update_id``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from firmweave.sizing import FILES_PER_BATCH
from firmweave.sources.catalog import SOURCES, Source
from firmweave.sources.tables import SourceTables, with_valid_domain

# Metadata retained from a record's latest message for comparison with incoming messages.
CHANGE_METADATA_COLUMNS = {
    "update_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp",
}
CHANGE_METADATA_SCHEMA = ", ".join(
    f"{column} {dtype}" for column, dtype in CHANGE_METADATA_COLUMNS.items()
)

# Composite key that identifies a record in the union of all feeds.
STACKED_KEY = ("source", "domain", "branch")

IS_DELETE = "change_type <=> 'delete'"
IS_UPSERT = f"NOT ({IS_DELETE})"


def get_feed_schema(source: Source) -> str:
    """Return the DDL schema of a source's feed: message metadata followed by the record columns."""
    return f"{CHANGE_METADATA_SCHEMA}, received_at timestamp, {source.schema}"


def read_feeds(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read all messages currently in ``<data_dir>/<source>_updates.parquet``."""
    return SourceTables(
        {
            s: spark.read.schema(get_feed_schema(s)).parquet(
                f"{data_dir}/{s.name}_updates.parquet"
            )
            for s in SOURCES
        }
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, which can be a directory receiving new files or a single file."""
    # The file stream source only accepts a single file if the path is a glob pattern.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    # By default Spark ignores files over a week older than the newest one, which could skip restored files.
    options = {"maxFilesPerTrigger": FILES_PER_BATCH.of(spark), "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def stream_feeds(spark: SparkSession, data_dir: str, *sources: Source) -> SourceTables:
    """Read the feeds of the given sources as streams. Defaults to all sources."""
    return SourceTables(
        {
            s: stream_table(spark, data_dir, f"{s.name}_updates", get_feed_schema(s))
            for s in sources or SOURCES
        }
    )


def usable_messages(source: Source, messages: DataFrame) -> DataFrame:
    """Filter to messages with a valid domain and no null key columns."""
    return with_valid_domain(source, messages).dropna(subset=source.record_key)


def stack_records(
    tables: SourceTables, *fields: str, keep: Iterable[str] = ()
) -> DataFrame:
    """Union all sources, selecting ``STACKED_KEY``, the common ``fields`` and the ``keep`` columns.

    ``branch`` is the address for sources whose record key includes it, and '' otherwise.
    """

    def align_source(source: Source, df: DataFrame) -> DataFrame:
        branch_expr = "address AS branch" if source.shares_domains else "'' AS branch"
        return source.align(df, "domain", *fields, keep=(branch_expr, *keep))

    return tables.per_source(align_source)


def stack_messages(feeds: SourceTables, *fields: str) -> DataFrame:
    """Union the valid messages of all feeds, including their change metadata columns."""
    return stack_records(
        feeds.transform(usable_messages), *fields, keep=CHANGE_METADATA_COLUMNS
    )


def get_latest_messages(
    messages: DataFrame, key: Sequence[str], tie_break: str | None = None
) -> DataFrame:
    """Return the latest message per key, including deletes. Supports batch and streaming DataFrames.

    Map-side partial aggregation prevents frequently updated records from becoming hot keys.

    Args:
        tie_break: A column that breaks ties between duplicates of a message; the greatest value wins.
    """
    version = struct("changed_at", "update_id", *([tie_break] if tie_break else []))
    payload = struct(*(column for column in messages.columns if column not in key))
    return (
        messages.groupBy(*key)
        .agg(max_by(payload, version).alias("latest"))
        .select(*key, "latest.*")
    )
