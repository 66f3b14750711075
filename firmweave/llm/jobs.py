"""Job entry points for the corpus operators. Each takes a SparkSession and data directory and uses production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from firmweave.errors import SetupError
from firmweave.llm.archive_reader import read_index, read_records
from firmweave.llm.archive_writer import write_archives
from firmweave.llm.boilerplate import remove_boilerplate
from firmweave.llm.decontamination import find_contamination
from firmweave.llm.jaccard_join import cluster_by_jaccard
from firmweave.llm.language import identify_languages, train_language_model
from firmweave.llm.licenses import scan_licenses
from firmweave.llm.packing import tokenize_and_chunk, pack_chunks
from firmweave.llm.quality import screen_quality
from firmweave.llm.sentence_spans import remove_repeated_spans
from firmweave.llm.token_counts import length_histogram, with_suffix_sums
from firmweave.llm.tokens import Vocabulary
from firmweave.operators.skew import look_up
from firmweave.sources.tables import read_table
from firmweave.workspace import new_temp_path, stage

VOCABULARY_FILE = "word_bpe_49k.json"


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, meaning those that appear on too many pages from the same source."""
    documents = read_table(spark, data_dir, "documents")
    return remove_boilerplate(
        documents.select("doc_id", "source", "text"), host=col("source")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to ZIP-packaged web archives, read them back and return the record metadata for each page."""
    archive_dir = (
        f"{output_dir}/archives" if output_dir else new_temp_path(spark, "archives")
    )
    records = read_records(
        read_index(write_archives(read_table(spark, data_dir, "pages"), archive_dir))
    )
    metadata = stage(
        records.withColumn("bytes", length("payload").cast("long")).drop(
            "payload", "url"
        ),
        "records",
    )
    responses = metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", "bytes"
    ).distinct()
    revisits = look_up(
        metadata.where("record_type = 'revisit'").drop("bytes"),
        originals,
        ["refers_to"],
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and count its similar documents."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 2,048-token sequences as possible."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a histogram of document token counts, including how much a context limit of each length would retain."""
    return with_suffix_sums(
        length_histogram(
            read_table(spark, data_dir, "documents"), vocabulary(tokenizer_dir)
        )
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans, removing those that already occurred earlier in the corpus."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, along with the matching passage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules calibrated to limit false rejections in every language."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    verdicts = screen_quality(documents, labels, stratum=col("lang")).verdicts
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "worst_rule",
        "severity",
        "cutoff",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents contaminated with benchmark items, with the fraction of each item they contain."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of every document."""
    predictions = predict_languages(read_table(spark, data_dir, "documents"))
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score", "accepted"
    )


def is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training to measure accuracy."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def predict_languages(documents: DataFrame) -> DataFrame:
    """Classify all documents using a model trained on the non-holdout documents with a non-null id."""
    return identify_languages(
        documents, train_language_model(documents.where(~is_holdout()))
    )


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document chunk, with its token ids replaced by a checksum."""
    chunks = tokenize_and_chunk(documents, vocabulary(tokenizer_dir))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the jobs' tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise SetupError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return Vocabulary(
        os.path.join(resolved_dir, VOCABULARY_FILE), drops_white_space=True
    )
