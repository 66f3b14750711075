"""Classify shared domains as company chains or hosting platforms based on the similarity of their listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    contains,
    exists,
    explode,
    length,
    lit,
    posexplode,
    when,
)

from firmweave.functions.keys import multilingual_name_words, phone_key
from firmweave.functions.text import fold
from firmweave.learning.logistic import (
    DECISION_THRESHOLD,
    LogisticModel,
    balanced_accuracy,
)
from firmweave.operators.frames import sql
from firmweave.operators.skew import ensure_parallelism
from firmweave.sources.catalog import LISTING
from firmweave.sources.tables import read_source, read_table, with_valid_domain
from firmweave.workspace import new_temp_path, stage, store

_REG_PARAM = 0.01
# Minimum length of a brand token. Shorter tokens match unrelated domains by chance.
_BRAND_LENGTH = 4

# Log of the listing count, fraction of names with a token found in the domain, and agreement rate for each trait.
_FEATURES = (
    "round(ln(listings))",
    "round(brand / listings, 1)",
    *(
        f"round(greatest({trait} - 1, 0) / (listings - 1), 1)"
        for trait in ("name", "category", "phone", "word")
    ),
)


def domain_traits(listings: DataFrame) -> DataFrame:
    """For each shared domain, count its ``listings`` and how many have the most frequent value of each trait."""
    valid_listings = ensure_parallelism(
        with_valid_domain(LISTING, listings).select(
            "domain", "name", "category", "phone"
        )
    )
    traits = _build_trait_columns()
    trait_values = (
        valid_listings.withColumn("words", multilingual_name_words(col("name")))
        .select("domain", posexplode(array(*traits.values())).alias("trait", "values"))
        .select("domain", "trait", explode("values").alias("value"))
        .where("value <> ''")
    )
    max_count_exprs = sql(
        *(
            f"max(IF(trait = {index}, count, 0)) AS {trait}"
            for index, trait in enumerate(traits)
        )
    )
    return (
        trait_values.groupBy(*trait_values.columns)
        .count()
        .groupBy("domain")
        .agg(*max_count_exprs)
        .where("listings > 1")
    )


def learned_domain_kind(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the reviewed domains and classify every shared domain as a chain or a platform."""
    output_dir = output_dir or new_temp_path(spark, "domain-kind")
    domains = stage(
        domain_traits(read_source(spark, data_dir, LISTING)), "domain-traits"
    )
    reviews = read_table(spark, data_dir, "domain_reviews").where(
        "kind IN ('chain', 'platform')"
    )
    training = domains.join(reviews.where("NOT holdout"), "domain")
    model = LogisticModel.fit(training, _FEATURES, "kind = 'chain'", _REG_PARAM)
    model.save(spark, f"{output_dir}/model")

    predictions = domains.select(
        "domain", "listings", model.probability().alias("chain_probability")
    ).selectExpr(
        "*",
        f"IF(chain_probability >= {DECISION_THRESHOLD}, 'chain', 'platform') AS predicted_kind",
    )
    holdout = predictions.join(reviews.where("holdout"), "domain")
    store(
        balanced_accuracy(holdout, "kind = 'chain'", "predicted_kind = 'chain'"),
        f"{output_dir}/quality",
    )
    return predictions


def _build_trait_columns() -> dict[str, Column]:
    """Build an array column for each trait that listings are compared on. Requires the name tokens in ``words``."""
    has_token_in_domain = exists(
        "words", lambda word: (length(word) >= _BRAND_LENGTH) & contains("domain", word)
    )
    return {
        "listings": array(lit("any")),
        "brand": array(when(has_token_in_domain, "own")),
        "name": array(array_join("words", " ")),
        "category": array(fold("category")),
        "phone": array(phone_key("phone")),
        "word": col("words"),
    }
