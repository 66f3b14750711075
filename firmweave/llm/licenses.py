"""Detect licences using the Dice coefficient between the word bigrams of a passage and a template.

Dice is twice the intersection size divided by the sum of the set sizes. To reach a threshold t, neither set can be
more than (2 - t) / t times as large as the other. Each template is therefore exploded over the size buckets it can
match, and passages are broadcast-joined on size bucket. Only built-in expressions are used, and the input documents
are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    exists,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    log,
    sequence,
    split,
    transform,
    when,
)

from firmweave.llm.columns import FLOAT_TOLERANCE, extract_normalised_words
from firmweave.llm.license_templates import TEMPLATES, LicenseTemplate
from firmweave.operators.frames import evaluate_once, create_local_dataframe

MIN_DICE = 0.8
# Templates are broadcast, so cap their total character count.
MAX_TEMPLATE_CHARS = 8 * 2**20

# The join key is a logarithmic size bucket. Each bucket is this many times as wide as the previous one.
_SIZE_BUCKET_GROWTH = 1.25
# Patterns that split text into paragraphs, lines and sentences, respectively.
_PASSAGE_DELIMITERS = (r"\n[ \t\r]*\n", r"\n", r"[.!?]\s|\n")
# Long templates can be formatted arbitrarily, so they are also matched wherever their opening words occur.
_LONG_TEMPLATE_WORDS, _OPENING_WORDS = 20, 3


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences in each ``text``, matching the full text and each paragraph, line and sentence.

    A long template may span several paragraphs of a document, so each occurrence of its first three words also
    starts a candidate window of the template's length. These passages are reported lowercased, without punctuation.

    Case, punctuation, comment markers and whitespace are ignored. Each passage is assigned to its most similar
    template if the score is at least ``min_dice``; ties go to the alphabetically first licence. Null, empty and
    unmatched texts produce no rows, as does empty input. Rows with the same ``doc_id``, including null, are
    aggregated together. Other columns are ignored.

    Returns:
        One row per ``doc_id`` and ``license``, with the highest ``dice`` and its ``passage`` (the shortest on ties).
    """
    if (
        not 0 < min_dice <= 1
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"min_dice must lie in (0, 1], and templates may have {MAX_TEMPLATE_CHARS} characters in all."
        )
    templates_df = _prepare_templates(documents.sparkSession, templates, min_dice)
    passages = _extract_candidate_passages(documents, templates_df).withColumn(
        "size_class", _size_bucket(F.size("bigrams"))
    )
    buckets = sequence(_size_bucket(col("fewest")), _size_bucket(col("most")))
    candidates = passages.join(
        broadcast(templates_df.withColumn("size_class", explode(buckets))), "size_class"
    )
    dice = expr(
        "2 * size(array_intersect(bigrams, wording)) / (size(bigrams) + size(wording))"
    )
    scored = candidates.where("size(bigrams) BETWEEN fewest AND most").withColumn(
        "dice", evaluate_once(dice)
    )
    return (
        scored.where(col("dice") + FLOAT_TOLERANCE >= min_dice)
        .groupBy("doc_id", "passage")
        .agg(
            expr("min_by(license, struct(-dice, license)) AS license"),
            F.max("dice").alias("dice"),
        )
        .groupBy("doc_id", "license")
        .agg(
            F.max("dice").alias("dice"),
            expr("min_by(passage, struct(-dice, length(passage), passage)) AS passage"),
        )
    )


def _with_bigrams(df: DataFrame) -> DataFrame:
    bigrams_sql = "transform(slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word))"
    bigrams_df = df.where("size(words) > 1").withColumn(
        "bigrams", evaluate_once(array_distinct(expr(bigrams_sql)))
    )
    return bigrams_df.drop("words")


def _size_bucket(size: Column) -> Column:
    return floor(log(_SIZE_BUCKET_GROWTH, size))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_dice: float
) -> DataFrame:
    """Return each template's prefix (``opening``), word count (``length``) and bigrams (``wording``).

    ``fewest`` and ``most`` are the inclusive bounds on the bigram count of a matching passage.
    """
    tokenized = create_local_dataframe(
        spark, templates, "license string, text string"
    ).withColumn("words", extract_normalised_words("text"))
    max_size_ratio = (2 - min_dice) / min_dice
    metadata_cols = {
        "opening": array_join(F.slice("words", 1, _OPENING_WORDS), " "),
        "length": F.size("words"),
    }
    return _with_bigrams(tokenized.withColumns(metadata_cols)).select(
        "license",
        *metadata_cols,
        col("bigrams").alias("wording"),
        ceil(F.size("bigrams") / max_size_ratio - FLOAT_TOLERANCE)
        .cast("int")
        .alias("fewest"),
        floor(F.size("bigrams") * max_size_ratio + FLOAT_TOLERANCE).alias("most"),
    )


def _select_prefilter_words(templates_df: DataFrame) -> list[str]:
    """Return keywords such that every match contains at least one, so other texts can skip bigram generation.

    This is prefix filtering: a match shares at least ``fewest`` of a template's bigrams, so it must contain one of any
    ``size - fewest + 1`` of them. The bigrams with the longest words are chosen because long words are rare.
    """
    longer_words = "transform(wording, pair -> array_max(transform(split(pair, ' '), w -> struct(length(w), w AS w))))"
    keywords_sql = (
        f"slice(sort_array({longer_words}, false).w, 1, size(wording) - fewest + 1)"
    )
    return [
        row.cue
        for row in templates_df.selectExpr(f"explode({keywords_sql}) AS cue")
        .distinct()
        .collect()
    ]


def _candidate_windows(words: Column, templates_df: DataFrame) -> Column:
    """Return the windows of ``words`` that start with a long template's prefix, up to that template's length."""
    long_templates = templates_df.where(col("length") >= _LONG_TEMPLATE_WORDS)
    lengths_by_prefix = dict(
        long_templates.groupBy("opening").agg(collect_set("length")).collect()
    )
    if not lengths_by_prefix:
        return array()
    lengths_map = create_map(
        *(lit(item) for entry in lengths_by_prefix.items() for item in entry)
    )
    first_words = sorted({prefix.split()[0] for prefix in lengths_by_prefix})

    def build_windows(start: Column) -> Column:
        lengths = coalesce(
            lengths_map[array_join(F.slice(words, start, _OPENING_WORDS), " ")], array()
        )
        return transform(
            lengths, lambda length: array_join(F.slice(words, start, length), " ")
        )

    # Skip start positions near the end of the text. Only a short notice fits there, and it is better reported verbatim.
    start_words = F.slice(
        words, 1, greatest(F.size(words) - (_LONG_TEMPLATE_WORDS - 1), lit(0))
    )
    starts = array_compact(
        transform(
            start_words, lambda word, index: when(word.isin(first_words), index + 1)
        )
    )
    return flatten(transform(starts, build_windows))


def _extract_candidate_passages(
    documents: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return each ``passage`` that contains a prefilter keyword from the templates, along with its ``bigrams``."""
    keywords = _select_prefilter_words(templates_df)

    def has_keyword(words: Column) -> Column:
        return exists(words, lambda word: word.isin(keywords))

    words = col("words")
    spans = concat(
        array("text"),
        *(split("text", delimiter) for delimiter in _PASSAGE_DELIMITERS),
        _candidate_windows(words, templates_df),
    )
    prefiltered = documents.select(
        "doc_id", "text", evaluate_once(extract_normalised_words("text")).alias("words")
    ).where(has_keyword(words))
    passages = prefiltered.select(
        "doc_id", explode(array_distinct(spans)).alias("passage")
    )
    tokenized = passages.withColumn(
        "words", evaluate_once(extract_normalised_words("passage"))
    )
    return _with_bigrams(tokenized.where(has_keyword(words)))
