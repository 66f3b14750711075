"""A materialized table of fused records, updated incrementally from source changes.

A platform's domain is a hot key: it may hold a third of all listings and is affected by every batch, so it
must not be fully recomputed and rewritten each time. Each domain's records are therefore stored in *parts*:
one for its linked entities, and one per address for its unlinked listings. A batch replaces the linked part
of each affected domain, plus only those address parts that may have changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    when,
)

from firmweave.operators.frames import union_all
from firmweave.operators.ranking import top_per_group
from firmweave.plans.fusion import (
    FUSED_COLUMNS,
    FUSED_SCHEMA,
    link_stacked_records,
    vote_and_score,
)
from firmweave.sources.batch_tables import KeyedTable
from firmweave.sources.catalog import LISTING
from firmweave.sources.feeds import IS_UPSERT
from firmweave.sources.record_store import INITIAL_BATCH, RecordStore
from firmweave.workspace import stage, stage_unless_small

_LINKED_PART = "linked"
_IS_LISTING = f"source = '{LISTING.name}'"


class FusedTable:
    """The ``fused`` table under a base directory. Expects stacked source records with the fields to be fused."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = KeyedTable(
            spark,
            f"{base_dir}/fused",
            f"{FUSED_SCHEMA}, part string",
            ["domain", "part"],
        )

    def load(self, records_df: DataFrame) -> None:
        """Run the initial load by fusing the stored source records, read directly from their files."""
        self._table.load(
            INITIAL_BATCH,
            _fuse_into_parts(records_df.withColumn("is_witness", lit(False))),
        )

    def revise(
        self,
        batch_id: int,
        changes_df: DataFrame,
        record_store: RecordStore | KeyedTable,
    ) -> None:
        """Update the table from the change messages that a batch applied to ``record_store``."""
        domains_df = stage_unless_small(
            changes_df.select("domain").distinct(), "touched"
        )
        unchanged_df = record_store.read_unchanged(
            batch_id, changes_df, only=domains_df
        ).where(IS_UPSERT)
        affected_df = union_all(
            [
                _select_context_records(unchanged_df),
                changes_df.withColumn("is_witness", lit(False)),
            ]
        )
        affected_df = stage(affected_df, "affected")
        self._table.replace(
            batch_id,
            _fuse_into_parts(affected_df.where(IS_UPSERT)),
            _get_parts_to_replace(affected_df),
        )

    def read(self) -> DataFrame:
        """Read the fused records as of the last committed batch."""
        return self._table.read().select(*FUSED_COLUMNS)


def _select_context_records(unchanged_df: DataFrame) -> DataFrame:
    """Select the unchanged records of the affected domains that are needed to fuse the changed records.

    If a domain has two or more unchanged listings, they remain unlinked and their stored records stay valid.
    Two of them are included, flagged ``is_witness``, only so that linking detects the domain as shared.
    """
    first_two_df = top_per_group(
        unchanged_df.where(_IS_LISTING), ["domain"], ["branch"], 2
    ).drop("position")
    listings_df = first_two_df.withColumn(
        "is_witness", count("*").over(Window.partitionBy("domain")) > 1
    )
    return listings_df.unionByName(
        unchanged_df.where(f"NOT {_IS_LISTING}").withColumn("is_witness", lit(False))
    )


def _get_parts_to_replace(affected_df: DataFrame) -> DataFrame:
    """Return the keys of each affected domain's linked part and each affected listing's possible address part."""
    linked_key = lit(_LINKED_PART)
    part_keys = when(
        expr(_IS_LISTING), array(linked_key, _part_key_for_address("branch"))
    ).otherwise(array(linked_key))
    return (
        affected_df.where("NOT is_witness")
        .select("domain", explode(part_keys).alias("part"))
        .distinct()
    )


def _fuse_into_parts(stored_df: DataFrame) -> DataFrame:
    entities_df = link_stacked_records(
        stored_df, "branch", "is_witness", from_files=True
    ).where("listing_is_witness IS NOT TRUE")
    part_key = when(
        col("set_aside"), _part_key_for_address("listing_branch")
    ).otherwise(_LINKED_PART)
    return vote_and_score(entities_df).select(*FUSED_COLUMNS, part_key.alias("part"))


def _part_key_for_address(address_column: str) -> Column:
    """Build the part key for the unlinked listings at an address. It belongs to the table key, so is never null."""
    return coalesce(concat(lit("at "), address_column), lit("nowhere"))
