"""Ingest CSV deliveries into the source tables as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmweave.operators.frames import sql, union_all
from firmweave.plans.landing import rejected_files
from firmweave.plans.validation import get_invalid_domain_rows
from firmweave.sources.batch_tables import AppendTable
from firmweave.sources.catalog import SOURCES
from firmweave.sources.deliveries import (
    DELIVERIES_TABLE,
    DELIVERY_SCHEMA,
    validate_headers,
    read_mixed_records,
    select_source_records,
)
from firmweave.sources.feeds import stream_table
from firmweave.sources.tables import with_valid_domain
from firmweave.streaming.runner import run_stream
from firmweave.workspace import run_concurrently, new_temp_path, stage


class IngestedTables:
    """Ingestion output tables: ``tables/<source>``, ``quarantine/<source>``, ``quarantine/files`` and ``log``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        def open_table(name: str, schema: str) -> AppendTable:
            return AppendTable(spark, f"{output_dir}/{name}", schema)

        self.spark = spark
        self.stored = {
            s: open_table(f"tables/{s.name}", f"file_id bigint, {s.schema}")
            for s in SOURCES
        }
        self.quarantined = {
            s: open_table(
                f"quarantine/{s.name}", f"file_id bigint, {s.schema}, reason string"
            )
            for s in SOURCES
        }
        self.rejected = open_table(
            "quarantine/files",
            f"{DELIVERY_SCHEMA}, missing_columns string, extra_columns int",
        )
        self.log = open_table("log", "file_id bigint, source string, accepted boolean")

    def ingest(self, batch_id: int, files: DataFrame) -> None:
        """Append each record in a batch of deliveries to its source table or to quarantine."""
        parsed_records = stage(read_mixed_records(files), "parsed")
        rows_by_table = {
            self.rejected: rejected_files(files),
            self.log: validate_headers(files).select("file_id", "source", "accepted"),
        }
        for source in SOURCES:
            records = select_source_records(parsed_records, source)
            rows_by_table[self.stored[source]] = with_valid_domain(source, records)
            rows_by_table[self.quarantined[source]] = get_invalid_domain_rows(
                source, records
            )
        run_concurrently(
            self.spark,
            (
                partial(table.append, batch_id, df)
                for table, df in rows_by_table.items()
            ),
        )

    def account(self) -> DataFrame:
        """Return the acceptance status and the stored and quarantined row counts for each delivered file."""
        records = union_all(
            table.read().select("file_id", lit(is_valid).alias("is_valid"))
            for is_valid, tables in ((True, self.stored), (False, self.quarantined))
            for table in tables.values()
        )
        count_exprs = sql(
            "count_if(is_valid) AS stored_rows",
            "count_if(NOT is_valid) AS quarantined_rows",
        )
        return (
            self.log.read()
            .join(records.groupBy("file_id").agg(*count_exprs), "file_id", "left")
            .fillna(0)
        )


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each CSV delivery exactly once, quarantine invalid files and records, and return a per-file summary."""
    output_dir = output_dir or new_temp_path(spark, "ingest")
    tables = IngestedTables(spark, output_dir)
    run_stream(
        stream_table(spark, data_dir, DELIVERIES_TABLE, DELIVERY_SCHEMA),
        tables.ingest,
        output_dir,
        every,
    )
    return tables.account()
