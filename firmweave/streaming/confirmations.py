"""Confirm a phone number as soon as two independent feeds report it for the same domain."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from firmweave.functions.keys import phone_key
from firmweave.operators.frames import union_all
from firmweave.operators.skew import skew_aware_join
from firmweave.sources.batch_tables import AppendTable
from firmweave.sources.catalog import SOCIAL, WEBSITE
from firmweave.sources.feeds import IS_UPSERT, stream_feeds
from firmweave.streaming.runner import run_stream
from firmweave.workspace import new_temp_path

MAX_GAP_MICROS = timedelta(hours=72) // timedelta(microseconds=1)

_PAIR_SCHEMA = "social_update_id bigint, website_update_id bigint, domain string, phone_key string, confirmed_at timestamp"


def join_phone_reports(social: DataFrame, website: DataFrame) -> DataFrame:
    """Join social reports in the first DataFrame to the website reports in the second that confirm them.

    The range join uses time buckets twice as wide as the maximum gap. Each report can then match in only
    two buckets, which avoids comparing a frequently reported number with its entire history.
    """

    def build_bucket_expr(micros: str) -> str:
        return f"{micros} - pmod({micros}, {2 * MAX_GAP_MICROS})"

    def prepare_join_side(
        reports: DataFrame, source: str, bucket_expr: str
    ) -> DataFrame:
        source_reports = reports.where(f"source = '{source}'")
        aliased_columns = (
            f"update_id AS {source}_update_id",
            f"micros AS {source}_micros",
        )
        return source_reports.selectExpr(
            "domain", "phone_key", *aliased_columns, f"{bucket_expr} AS period"
        )

    buckets = f"explode(array({build_bucket_expr(f'micros - {MAX_GAP_MICROS}')}, {build_bucket_expr(f'micros + {MAX_GAP_MICROS}')}))"
    candidate_pairs = skew_aware_join(
        prepare_join_side(social, SOCIAL.name, build_bucket_expr("micros")),
        prepare_join_side(website, WEBSITE.name, buckets),
        ["domain", "phone_key", "period"],
    )
    return candidate_pairs.where(
        f"abs(social_micros - website_micros) <= {MAX_GAP_MICROS}"
    ).selectExpr(
        "social_update_id",
        "website_update_id",
        "domain",
        "phone_key",
        "timestamp_micros(greatest(social_micros, website_micros)) AS confirmed_at",
    )


def stream_phone_confirmations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write social and website message pairs that match on domain and phone within three days to ``confirmations``.

    Previous reports are stored in the ``reports`` table instead of using a stream-stream join, whose state
    cannot distribute a hot key across tasks.
    """
    output_dir = output_dir or new_temp_path(spark, "confirmations")
    upserts = stream_feeds(spark, data_dir, SOCIAL, WEBSITE).valid().where(IS_UPSERT)
    deduplicated = (
        upserts.stacked(
            "domain", "phone", keep=("update_id", "unix_micros(changed_at) AS micros")
        )
        .select(
            "source",
            "update_id",
            "domain",
            "micros",
            phone_key("phone").alias("phone_key"),
        )
        .where("phone_key <> ''")
        .dropDuplicates(["source", "update_id"])
    )
    reports = AppendTable(spark, f"{output_dir}/reports", deduplicated.schema.toDDL())
    confirmations = AppendTable(spark, f"{output_dir}/confirmations", _PAIR_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_df = reports.append(batch_id, batch_df)
        min_ts, max_ts = new_df.selectExpr("min(micros)", "max(micros)").first()
        if min_ts is None:
            return
        old_df = reports.read(before=batch_id).where(
            f"micros BETWEEN {min_ts - MAX_GAP_MICROS} AND {max_ts + MAX_GAP_MICROS}"
        )
        # Each pair is written by the batch in which its second report arrives.
        pairs = [
            join_phone_reports(new_df, union_all([new_df, old_df])),
            join_phone_reports(old_df, new_df),
        ]
        confirmations.append(batch_id, union_all(pairs))

    run_stream(deduplicated, process_batch, output_dir, every)
    return confirmations.read()
