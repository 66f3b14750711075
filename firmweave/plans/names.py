"""Fuzzy name matching for rows whose domains are missing, incorrect or different."""

from pyspark.sql import DataFrame, SparkSession

from firmweave.functions.keys import postcode_key
from firmweave.functions.text import fold
from firmweave.operators.edit_join import edit_distance_join
from firmweave.operators.frames import alias_columns
from firmweave.operators.gram_join import find_similar_texts
from firmweave.operators.skew import skew_aware_join
from firmweave.plans.match_keys import extract_all_names
from firmweave.sources.catalog import LISTING, SOCIAL, Source
from firmweave.sources.tables import SourceTables
from firmweave.workspace import stage, stage_unless_small

MAX_EDIT_DISTANCE = 2
MIN_TRIGRAM_SIMILARITY = 0.8

_BLOCKING_COLUMNS = ["country", "postcode"]


def match_within_postcodes(
    tables: SourceTables, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Match social pages to listings by name edit distance, blocking on country and postcode."""

    def prepare_records(source: Source, df: DataFrame) -> DataFrame:
        normalised_columns = alias_columns(
            country=fold("country_name"),
            postcode=postcode_key("zip_code"),
            name=fold("name"),
        )
        valid_records = df.select("domain", *normalised_columns).where(
            "country <> '' AND postcode <> '' AND name <> ''"
        )
        return stage(valid_records.distinct(), f"{source.name}-items")

    records = tables.run(prepare_records)
    # Deduplicate names so each is compared once, regardless of how many domains use it.
    names = records.run(
        lambda _, df: stage_unless_small(
            df.selectExpr(*_BLOCKING_COLUMNS, "name AS text").distinct(), "names"
        )
    )
    pairs = edit_distance_join(
        names[SOCIAL], names[LISTING], _BLOCKING_COLUMNS, max_edits
    )
    pairs = pairs.toDF(*_BLOCKING_COLUMNS, "social_name", "listing_name", "edits")
    for source in (SOCIAL, LISTING):
        domains = records[source].toDF(
            f"{source.name}_domain", *_BLOCKING_COLUMNS, f"{source.name}_name"
        )
        pairs = skew_aware_join(
            stage_unless_small(pairs, "name-pairs"),
            domains,
            [*_BLOCKING_COLUMNS, f"{source.name}_name"],
        )
    return pairs.select(
        *_BLOCKING_COLUMNS,
        "social_domain",
        "social_name",
        "listing_domain",
        "listing_name",
        "edits",
    )


def match_names_within_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match social pages to listings in the same postcode whose names are at most two edits apart."""
    return match_within_postcodes(SourceTables.read(spark, data_dir, SOCIAL, LISTING))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate names with a trigram similarity of at least 80%."""
    normalised_names = extract_all_names(SourceTables.read(spark, data_dir)).select(
        fold("name").alias("text")
    )
    return find_similar_texts(normalised_names, MIN_TRIGRAM_SIMILARITY).toDF(
        "name_a", "name_b", "similarity"
    )
