"""Text quality metrics, computed over each full text without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from firmweave.llm.batches import TokenizedBatch, slices, split_lines, split_words

# Words are delimited by ASCII whitespace, and lines by line feeds.
TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of eight that occur twice or more, the first occurrence included",
    "n_lines": "lines with a word",
    "n_echo_words": "words that equal the one before",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_letterless_words": "words without a letter",
}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEATED_NGRAM_SIZE = 8


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct column of all ``TEXT_METRICS``. Every metric is 0 for null and empty texts."""

    @arrow_udf(", ".join(f"{name} long" for name in TEXT_METRICS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_batch_metrics(texts[chunk]) for chunk in slices(texts)]
        )

    return compute_metrics(text)


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    word_keys = _per_text_token_keys(words)

    def sum_per_text(distinct_word_values: pa.Array) -> np.ndarray:
        return words.totals(
            distinct_word_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    word_lengths = pc.utf8_length(words.distinct)
    is_duplicate_line = np.ones(len(lines.codes), bool)
    is_duplicate_line[np.unique(_per_text_token_keys(lines), return_index=True)[1]] = (
        False
    )
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(word_lengths),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": lines.totals(is_duplicate_line),
        "n_repeat_words": words.totals(_flag_repeated_ngrams(word_keys)),
        "n_lines": np.diff(lines.bounds),
        "n_echo_words": words.totals(np.diff(word_keys, prepend=-1) == 0),
        "n_capital_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(words.distinct), pc.greater(word_lengths, 1))
        ),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))
        ),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in TEXT_METRICS], list(TEXT_METRICS)
    )


def _per_text_token_keys(tokens: TokenizedBatch) -> np.ndarray:
    """Return an integer key per token, shared only by identical tokens within the same text."""
    return tokens.owners() * len(tokens.distinct) + tokens.codes


def _flag_repeated_ngrams(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by a repeated n-gram.

    N-grams are compared exactly by prefix doubling, which assigns ids to those of 1, 2, 4 and 8 words. An n-gram can
    only repeat if both its halves do, so each step has fewer candidates. An n-gram that crosses a text boundary has a
    unique combination of keys from both texts, so it never matches another.
    """
    starts, ngram_size = np.arange(len(keys)), 1
    is_covered = np.zeros(len(keys), bool)
    while True:
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if ngram_size == _REPEATED_NGRAM_SIZE:
            break
        id_by_position = np.full(len(is_covered) + ngram_size, -1)
        id_by_position[starts] = ngram_ids
        starts = starts[id_by_position[starts + ngram_size] >= 0]
        keys = (
            id_by_position[starts] * len(counts) + id_by_position[starts + ngram_size]
        )
        ngram_size *= 2
    for offset in range(ngram_size):
        is_covered[starts + offset] = True
    return is_covered
