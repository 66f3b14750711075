"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All but the last stage
preserve the input schema, including any extra columns. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from firmweave.llm.boilerplate import remove_boilerplate
from firmweave.llm.columns import restore_columns, set_aside
from firmweave.llm.decontamination import remove_contaminated
from firmweave.llm.jaccard_join import remove_near_duplicates
from firmweave.llm.jobs import build_packing_layout, predict_languages
from firmweave.sources.tables import read_table
from firmweave.workspace import stage_with_cleanup, read_or_compute


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts. Labels are not modified.

    The classifier is trained on the input's ``lang`` column, so all documents are dropped if none is labelled.
    """
    predictions = predict_languages(
        set_aside(docs, doc_id=col("doc_id"), text=col("text"), lang=col("lang"))
    )
    return restore_columns(predictions.where("accepted"))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``. Rows are kept even if their text becomes empty."""
    cleaned = remove_boilerplate(
        set_aside(docs, text=col("text")), host=col("row.source")
    )
    return restore_columns(
        cleaned, text=col("text"), n_chars=length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact and near duplicates."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 2,048-token sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet for the next to read.

    Args:
        output_dir: Directory in which each stage's output is persisted under the stage name. A rerun with the same
            directory resumes after the last completed stage. By default, outputs last only as long as the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        compute = partial(stage_fn, spark, docs, sf_dir)
        docs = (
            read_or_compute(spark, compute, f"{output_dir}/{name}")
            if output_dir
            else stage_with_cleanup(spark, compute, name)
        )
    return docs
