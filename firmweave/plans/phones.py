"""Phone numbers as a secondary link key when the domain alone is insufficient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from firmweave.functions.keys import phone_key
from firmweave.operators.frames import most_frequent_value, alias_columns, sql
from firmweave.operators.linking import filter_unique_keys
from firmweave.operators.skew import look_up
from firmweave.sources.catalog import LISTING
from firmweave.sources.tables import SourceTables, source_bitmask
from firmweave.workspace import stage_unless_small


def extract_phone_keys(tables: SourceTables) -> DataFrame:
    """Return ``source``, ``domain`` and ``phone_key`` for rows with a valid domain and a phone containing a digit."""
    df = tables.valid().stacked("domain", "phone")
    return df.where("phone RLIKE '[0-9]'").select(
        "source", "domain", phone_key("phone").alias("phone_key")
    )


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers shared by multiple domains, as with related sites, switchboards and placeholders."""
    domain_stats = (
        extract_phone_keys(SourceTables.read(spark, data_dir))
        .groupBy("phone_key", "domain")
        .agg(*alias_columns(rows=count("*"), seen=source_bitmask()))
    )
    phone_stats = domain_stats.groupBy("phone_key").agg(
        *sql(
            "count(*) AS domains",
            "sum(rows) AS row_count",
            "bit_count(bit_or(seen)) AS sources",
        ),
        most_frequent_value("domain", "rows")["domain"].alias("top_domain"),
    )
    return phone_stats.where("domains > 1")


def link_listings_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link listings with an invalid or shared domain when their phone matches exactly one domain in other sources."""
    tables = SourceTables.read(spark, data_dir)
    unique_domains = filter_unique_keys(
        tables.valid()[LISTING].select("domain"), "domain"
    )
    listings = tables[LISTING].select("domain", "name", "address", "phone")
    unlinked = look_up(
        listings,
        stage_unless_small(unique_domains, "linkable"),
        ["domain"],
        "left_anti",
    )
    unlinked = stage_unless_small(
        unlinked.withColumn("phone_key", phone_key("phone")), "unlinked"
    )

    other_source_phones = (
        extract_phone_keys(tables)
        .where(f"source <> '{LISTING.name}'")
        .drop("source")
        .distinct()
    )
    phone_lookup = other_source_phones.groupBy("phone_key").agg(
        *sql("count(*) AS owners", "min(domain) AS owner")
    )
    return look_up(
        unlinked, stage_unless_small(phone_lookup, "owners"), ["phone_key"]
    ).selectExpr(
        *listings.columns,
        "coalesce(owners, 0) AS owners",
        "IF(owners = 1, owner, NULL) AS linked_domain",
    )
