"""Resolve a single postal address for each entity.

Address parts depend on each other, so they are not voted on individually. One source's address is
chosen as the primary, and its missing parts are filled only from sources that do not conflict with it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    exists,
    isnotnull,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from firmweave.functions.addresses import ADDRESS_FIELDS, ADDRESS_PARTS, address_parts
from firmweave.functions.arrays import array_max_by
from firmweave.operators.frames import record
from firmweave.operators.skew import ensure_parallelism
from firmweave.plans.fusion import read_entities

# Listings come from a map directory, which depends on accurate addresses. Websites provide only a city.
ADDRESS_TRUST_ORDER = ("listing", "social", "website")

_STREET_INDEX = ADDRESS_PARTS.index("street")


def fuse_addresses(entities_df: DataFrame) -> DataFrame:
    """Return each entity's ``domain``, address parts and full ``address``, with '' for missing values.

    The primary ``source`` is chosen by having a street, then by number of compatible addresses, then by trust
    order. ``defined`` counts the sources with an address, and ``agreeing`` those compatible with the result.
    """

    def count_compatible(parts: Column) -> Column:
        return size(
            F.filter(
                "offers", lambda offer: _addresses_compatible(offer["parts"], parts)
            )
        )

    def ranking_key(offer: Column) -> Column:
        return record(
            has_street=offer["parts"][_STREET_INDEX].isNotNull(),
            support=count_compatible(offer["parts"]),
        )

    line_exprs = (
        "concat_ws(' ', house_number, street)",
        "'Unit ' || unit",
        "concat_ws(' ', postcode, city)",
    )
    return (
        entities_df.select("domain", _address_candidates().alias("offers"))
        .withColumn("lead", array_max_by(col("offers"), ranking_key))
        .withColumn(
            "parts", aggregate("offers", col("lead.parts"), _fill_missing_parts)
        )
        .withColumns({part: col("parts")[i] for i, part in enumerate(ADDRESS_PARTS)})
        .withColumn("agreeing", count_compatible(col("parts")))
        .selectExpr(
            "domain",
            *ADDRESS_PARTS,
            f"array_join(array_remove(array({', '.join(line_exprs)}), ''), ', ') AS address",
            "lead.source",
            "size(offers) AS defined",
            "agreeing",
        )
        .fillna("")
    )


def merge_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sources' free-text addresses and fuse them into one postal address per entity."""
    return fuse_addresses(
        ensure_parallelism(read_entities(spark, data_dir, *ADDRESS_FIELDS))
    )


def _address_candidates() -> Column:
    """Build an array of an entity's candidate addresses as ``source`` and ``parts`` structs, in trust order."""
    raw_addresses = (
        record(
            source=lit(source),
            **{field: col(f"{source}_{field}") for field in ADDRESS_FIELDS},
        )
        for source in ADDRESS_TRUST_ORDER
    )
    non_null = F.filter(
        array(*raw_addresses),
        lambda row: coalesce(*(row[f] for f in ADDRESS_FIELDS)).isNotNull(),
    )
    parsed = transform(
        non_null, lambda row: record(source=row["source"], parts=address_parts(row))
    )
    return F.filter(parsed, lambda offer: exists(offer["parts"], isnotnull))


def _fill_missing_parts(parts: Column, offer: Column) -> Column:
    """Fill an address's null parts from the candidate address ``offer``, unless the two conflict."""
    filled = zip_with(parts, offer["parts"], lambda left, right: coalesce(left, right))
    return when(_addresses_compatible(parts, offer["parts"]), filled).otherwise(parts)


def _addresses_compatible(parts: Column, other_parts: Column) -> Column:
    """Return whether two addresses match on every part that is non-null in both."""
    mismatches = zip_with(
        parts, other_parts, lambda left, right: coalesce(left != right, lit(False))
    )
    return ~array_contains(mismatches, True)
