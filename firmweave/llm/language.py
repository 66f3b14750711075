"""Compression-based language identification: text compresses best with a dictionary in its own language.

Each language is modelled by a zstandard raw-content dictionary, which is just sample text. A document is compressed
with every dictionary, and the smallest output determines the predicted language. If the margin over the runner-up
is too small, the prediction is rejected: the text is too short, mixed-language or in an unknown language.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    concat,
    create_map,
    explode,
    expr,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    substring,
    when,
    xxhash64,
)

from firmweave.llm.columns import restore_columns, set_aside
from firmweave.operators.frames import evaluate_once
from firmweave.operators.ranking import top_per_group
from firmweave.workspace import ship_library

UNDETERMINED = "und"
MIN_MARGIN = 0.02
# Caps the model at 64 MiB with the default dictionary size.
MAX_LANGUAGES = 512

# Build dictionaries from passages of this size so that each one samples many documents.
_PASSAGE_BYTES = 256
# Compress text in segments. In a single long stream, earlier input would soon displace the dictionary.
_SEGMENT_BYTES = 4096
# Segments shorter than this carry little signal, so they justify a slower, higher compression level.
_SHORT_BYTES = 256
_LEVEL, _SHORT_LEVEL = 5, 16
# zstandard leaves a block uncompressed unless it saves several bytes. This padding makes every block compressible.
_PADDING_BYTES = bytes(64)


class LanguageModel:
    """Language classifier backed by one raw-content dictionary per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.dictionaries = dict(sorted(dictionaries.items()))

    def classify(self, text: bytes | None) -> tuple[str, float]:
        """Return the language that best compresses the normalised text, and its relative margin over the runner-up.

        A no-dictionary baseline is also a runner-up candidate, so the margin is meaningful for a single language too.
        """
        if not text or not self.dictionaries:
            return UNDETERMINED, 0.0
        segments = (
            text[start : start + _SEGMENT_BYTES]
            for start in range(0, len(text), _SEGMENT_BYTES)
        )
        *sizes, baseline_size = np.sum(
            [self._sizes(segment) for segment in segments], axis=0
        ).tolist()
        (best_size, language), *others = sorted(zip(sizes, self.dictionaries))
        runner_up_size = min([baseline_size, *(size for size, _ in others)])
        return language, max(0.0, 1 - best_size / runner_up_size)

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.dictionaries,)

    def _sizes(self, segment: bytes) -> list[int]:
        padded = segment + _PADDING_BYTES
        compressors = self._compressors[
            _SHORT_LEVEL if len(segment) < _SHORT_BYTES else _LEVEL
        ]
        return [len(compressor.compress(padded)) for compressor in compressors]

    @cached_property
    def _compressors(self) -> dict[int, list[zstandard.ZstdCompressor]]:
        contents = [*self.dictionaries.values(), b""]
        return {
            level: [_build_compressor(content, level) for content in contents]
            for level in (_LEVEL, _SHORT_LEVEL)
        }


def train_language_model(
    labelled_df: DataFrame, sample_size: int = 1000, dictionary_bytes: int = 2**17
) -> LanguageModel:
    """Build one dictionary per ``lang`` from hash-sampled passages of ``text``.

    The model is independent of row order and partitioning. Rows with a null language or no letters are ignored,
    and passages are deduplicated. Empty input produces a model with no languages.

    Args:
        sample_size: Approximate number of documents to sample per language.
        dictionary_bytes: Maximum dictionary size per language.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` labels.
    """
    examples = labelled_df.select("lang", "text").where(
        col("lang").isNotNull() & _has_letter("text")
    )
    # Count distinct texts, since duplicates share a hash and are sampled together or not at all.
    counts = (
        examples.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    if not counts:
        return LanguageModel({})
    strides = create_map(
        *(
            lit(x)
            for lang, count in counts
            for x in (lang, max(1, count // sample_size))
        )
    )
    sampled = examples.where(pmod(xxhash64("text"), strides[col("lang")]) == 0)
    passages = (
        sampled.select(
            "lang", evaluate_once(_extract_letter_runs("text")).alias("letters")
        )
        .select(
            "*",
            explode(sequence(lit(1), length("letters"), lit(_PASSAGE_BYTES))).alias(
                "begin"
            ),
        )
        .select(
            "lang", substring("letters", col("begin"), _PASSAGE_BYTES).alias("passage")
        )
        .distinct()
    )
    selected = top_per_group(
        passages,
        ["lang"],
        [xxhash64("passage")],
        max(1, dictionary_bytes // _PASSAGE_BYTES),
    )
    dictionaries = selected.groupBy("lang").agg(
        expr("listagg(passage) WITHIN GROUP (ORDER BY position)")
    )
    return LanguageModel(
        {language: bytes(content) for language, content in dictionaries.collect()}
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each full ``text`` from its lowercased letters, without a shuffle.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
    Ties go to the alphabetically first language, with score 0. All rows are preserved, including duplicates.

    Returns:
        The input columns plus ``lang_pred``, ``score`` (the margin, from 0 to 1) and ``accepted`` (false for ``und``
        or a margin below ``min_margin``). Existing columns with these names are overwritten.
    """
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("language string, margin double")
    def classify(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_model.value.classify(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "margin": pa.float64()})
        )

    classified = set_aside(documents, verdict=classify(_extract_letter_runs("text")))
    language = col("verdict.language")
    margin = col("verdict.margin")
    return restore_columns(
        classified.select("row", evaluate_once(col("verdict")).alias("verdict")),
        lang_pred=language,
        score=margin,
        accepted=(language != UNDETERMINED) & (margin >= min_margin),
    )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _extract_letter_runs(text_col: str) -> Column:
    """Return the lowercased letter runs as UTF-8, each surrounded by spaces, or null if there are no letters."""
    normalised = regexp_replace(
        concat(lit(" "), lower(text_col), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return when(_has_letter(text_col), normalised.cast("binary"))


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
