"""Monitor the change feeds for data quality, conflicts with fused records and newly shared domains."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, unix_micros

from firmweave.functions.domains import is_valid_domain
from firmweave.functions.similarity import keys_agree
from firmweave.functions.text import null_if_empty
from firmweave.operators.frames import alias_columns, sql, union_all
from firmweave.operators.membership import rows_with_keys
from firmweave.operators.ranking import top_per_group
from firmweave.operators.skew import look_up
from firmweave.operators.voting import FieldRule
from firmweave.plans.reports import best_record_per_domain
from firmweave.plans.rules import NAME, PHONE
from firmweave.sources.batch_tables import AppendTable, KeyedTable
from firmweave.sources.catalog import LISTING, SOCIAL
from firmweave.sources.feeds import IS_UPSERT, IS_DELETE, stream_feeds, usable_messages
from firmweave.sources.tables import read_source
from firmweave.streaming.runner import run_stream
from firmweave.workspace import (
    new_temp_path,
    stage,
    stage_unless_small,
    read_or_compute,
)

LATE_THRESHOLD_MICROS = timedelta(hours=1) // timedelta(microseconds=1)

_UTC_DAY_EXPR = "date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400)))"
_CHECK_RESULT_SCHEMA = "update_id bigint, domain string, fused_name string, fused_score int, name_agrees boolean, phone_agrees boolean"
_ALERT_SCHEMA = "domain string, shared_at timestamp, addresses bigint"


def compare_messages_to_fused(
    messages: DataFrame, best_records: DataFrame
) -> DataFrame:
    """Flag whether each message's name and phone match its domain's fused record, where both values are present."""

    def build_match_flag(rule: FieldRule) -> Column:
        message_key, fused_key = (
            rule.key(null_if_empty(column))
            for column in (rule.name, f"fused_{rule.name}")
        )
        return keys_agree(message_key, fused_key).alias(f"{rule.name}_agrees")

    lookup_df = best_records.selectExpr(
        "domain", "name AS fused_name", "phone AS fused_phone", "score AS fused_score"
    )
    joined_df = look_up(
        messages, _filter_to_batch_domains(messages, lookup_df), ["domain"]
    )
    return joined_df.select(
        "update_id",
        "domain",
        "fused_name",
        "fused_score",
        build_match_flag(NAME),
        build_match_flag(PHONE),
    )


def find_shared_domains(observations: DataFrame) -> DataFrame:
    """Return domains with two or more ``addresses``, with ``shared_at`` set to when the second was first seen.

    ``observations`` has ``domain``, ``address`` and ``known_from``, which is null for the initial snapshot.
    """
    # Wrap the value in a struct so that min() orders nulls first instead of ignoring them.
    first_seen_expr = expr("min(struct(known_from)).known_from AS shared_at")
    addresses = observations.groupBy("domain", "address").agg(first_seen_expr)
    second_addresses = top_per_group(addresses, ["domain"], ["shared_at"], 2).where(
        "position = 2"
    )
    address_counts = addresses.groupBy("domain").agg(count("*").alias("addresses"))
    return second_addresses.select("domain", "shared_at").join(address_counts, "domain")


def stream_domain_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write counts of messages, deletes, invalid domains and late messages per feed and UTC day to ``daily``."""
    output_dir = output_dir or new_temp_path(spark, "feed-quality")
    metadata_columns = ("update_id", "change_type", "changed_at", "received_at")
    metrics = alias_columns(
        messages=count("*"),
        deletes=count_if(expr(IS_DELETE)),
        invalid_domains=count_if(~is_valid_domain("domain")),
        late_messages=count_if(
            unix_micros("received_at") - unix_micros("changed_at")
            > LATE_THRESHOLD_MICROS
        ),
    )
    daily_counts = (
        stream_feeds(spark, data_dir)
        .stacked("domain", keep=metadata_columns)
        .dropDuplicates(["source", "update_id"])
        .groupBy("source", expr(f"{_UTC_DAY_EXPR} AS day"))
        .agg(*metrics)
    )
    daily_table = KeyedTable(
        spark, f"{output_dir}/daily", daily_counts.schema.toDDL(), ["source", "day"]
    )
    run_stream(daily_counts, daily_table.replace, output_dir, every)
    return daily_table.read()


def stream_check_against_fused(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compare each social upsert with its domain's best fused record and write the results to ``verdicts``.

    The first run snapshots the fused records in ``lookup``, so results do not depend on processing time.
    """
    output_dir = output_dir or new_temp_path(spark, "feed-check")
    best_records = read_or_compute(
        spark, lambda: best_record_per_domain(spark, data_dir), f"{output_dir}/lookup"
    )
    upserts = stream_feeds(spark, data_dir, SOCIAL).valid()[SOCIAL].where(IS_UPSERT)
    deduplicated = upserts.select(
        "update_id", "domain", "name", "phone"
    ).dropDuplicates(["update_id"])
    check_results = AppendTable(spark, f"{output_dir}/verdicts", _CHECK_RESULT_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        check_results.append(
            batch_id,
            compare_messages_to_fused(stage(batch_df, "messages"), best_records),
        )

    run_stream(deduplicated, process_batch, output_dir, every)
    return check_results.read()


def stream_shared_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``alerts`` for domains that are no longer safe to link because the feed added a second address."""
    output_dir = output_dir or new_temp_path(spark, "shared-alerts")

    def summarise_listings() -> DataFrame:
        listings = read_source(spark, data_dir, LISTING)
        return listings.groupBy("domain").agg(
            *sql("count(*) > 1 AS shared", "min(address) AS address")
        )

    listing_summary = read_or_compute(spark, summarise_listings, f"{output_dir}/listed")
    upserts = usable_messages(
        LISTING, stream_feeds(spark, data_dir, LISTING)[LISTING]
    ).where(IS_UPSERT)
    first_seen = upserts.groupBy("domain", "address").agg(
        F.min("changed_at").alias("known_from")
    )
    observations = KeyedTable(
        spark, f"{output_dir}/sightings", first_seen.schema.toDDL(), LISTING.record_key
    )
    alerts = KeyedTable(spark, f"{output_dir}/alerts", _ALERT_SCHEMA, ["domain"])

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df, "seen")
        baseline = _filter_to_batch_domains(batch_df, listing_summary)
        updated = observations.replace(
            batch_id,
            look_up(batch_df, baseline.where("shared"), ["domain"], "left_anti"),
        )
        addresses = [
            observations.read(only=updated.select("domain").distinct()),
            baseline.where("NOT shared").dropna(),
        ]
        alerts.replace(batch_id, find_shared_domains(union_all(addresses)))

    run_stream(first_seen, process_batch, output_dir, every)
    return alerts.read()


def _filter_to_batch_domains(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Filter stored rows to the batch's domains so that later joins do not shuffle the whole table."""
    return stage_unless_small(
        rows_with_keys(stored_df, batch_df.select("domain").distinct()), "touched"
    )
