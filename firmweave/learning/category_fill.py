"""Train a text classifier on listings and predict a category for every social page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from firmweave.functions.keys import category_keys
from firmweave.functions.text import fold
from firmweave.learning.naive_bayes import NaiveBayesModel
from firmweave.operators.frames import alias_columns, row_digest
from firmweave.operators.skew import look_up, ensure_parallelism
from firmweave.sources.catalog import LISTING, SOCIAL
from firmweave.sources.tables import SourceTables
from firmweave.workspace import new_temp_path, stage, stage_unless_small, store


def text_features(name_col: str, text_col: str) -> Column:
    """Return the distinct tokens of the name and text columns, plus the name tokens prefixed with ``name:``.

    A token is more informative in a name than in free text, and the prefix lets the model weight the two separately.
    """

    def tokenise(*columns: str) -> Column:
        return regexp_extract_all(lower(concat_ws(" ", *columns)), lit(r"\p{L}{2,}"), 0)

    return array_union(
        tokenise(name_col, text_col),
        transform(tokenise(name_col), lambda token: concat(lit("name:"), token)),
    )


def train_category_model(listings: DataFrame, model_path: str) -> NaiveBayesModel:
    """Train a model that predicts a listing's normalised ``category`` from its ``name`` and ``text``."""
    labelled = listings.select(fold("category").alias("label"), "name", "text").where(
        "label <> ''"
    )
    examples = ensure_parallelism(labelled).select(
        "label", text_features("name", "text").alias("features")
    )
    return NaiveBayesModel.fit(examples, model_path)


def predict_categories(pages: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to each page, and drop ``description``."""
    pages_with_id = pages.withColumn("id", F.hex(row_digest("name", "description")))
    distinct_texts = ensure_parallelism(
        pages_with_id.select("id", "name", "description").distinct(), "id"
    )
    features = stage_unless_small(
        distinct_texts.select(
            "id", text_features("name", "description").alias("features")
        ),
        "texts",
    )
    predictions = stage(
        model.predict(features).withColumnRenamed("label", "predicted_category"),
        "predictions",
    )
    return look_up(pages_with_id.drop("description"), predictions, ["id"]).drop("id")


def hit_rate(predictions: DataFrame) -> DataFrame:
    """Return one row with the count of labelled ``pages`` and the fraction whose categories include the prediction."""
    labelled = predictions.withColumn("own", category_keys("categories")).where(
        "size(own) > 0"
    )
    is_hit = expr("int(coalesce(array_contains(own, predicted_category), false))")
    return labelled.agg(*alias_columns(pages=count("*"), hit_rate=avg(is_hit)))


def learned_category_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each social page's category from its name and description, using a model trained only on listings."""
    output_dir = output_dir or new_temp_path(spark, "category-fill")
    tables = SourceTables.read(spark, data_dir, SOCIAL, LISTING)
    model = train_category_model(tables[LISTING], f"{output_dir}/model")
    predictions = predict_categories(
        tables[SOCIAL].select("domain", "name", "categories", "description"), model
    )
    predictions = stage_unless_small(predictions, "suggestions")
    store(hit_rate(predictions), f"{output_dir}/quality")
    return predictions
