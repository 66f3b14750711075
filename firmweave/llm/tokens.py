"""Tokenize texts inside Spark tasks using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from firmweave.llm.batches import split_words
from firmweave.workspace import ship_library

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A worker clears its word cache once the cached words and their token ids exceed this size.
_MEMO_BYTES = 32 * 2**20
# The tokenizer holds about 100 bytes per token during a call, so limit the number of texts per call.
_ENCODE_BATCH_SIZE = 256
_WHITESPACE_PROBE_TEXT = " It's  2 o'clock,\n\tsaid Zoë . "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, which only needs to exist on the driver.

    Attributes:
        drops_white_space: Whether encoding a text is equivalent to encoding each of its words separately. If so, each
            distinct word is encoded once and cached, which produces the same token ids several times faster.
    """

    path: str
    drops_white_space: bool = False

    def broadcast(self, spark: SparkSession) -> Broadcast[Encoder]:
        """Broadcast an encoder to the executors. It is as large as the file, and workers reuse it across tasks."""
        ship_library(spark)
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")
        return spark.sparkContext.broadcast(
            (WordEncoder if self.drops_white_space else Encoder)(tokenizer_json)
        )


class Encoder:
    """Encodes full texts without padding, truncation or added special tokens."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce an empty list."""
        strings = texts.fill_null("").to_pylist()
        batches = (
            strings[begin : begin + _ENCODE_BATCH_SIZE]
            for begin in range(0, len(strings), _ENCODE_BATCH_SIZE)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encodings in encoded_batches for encoding in encodings],
            _TOKEN_IDS_TYPE,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so tokenizer parallelism would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


class WordEncoder(Encoder):
    """Encodes word by word and caches the results. Requires a tokenizer that drops whitespace."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce an empty list."""
        words = split_words(texts)
        cache_indices = self._remember(words.distinct.cast(pa.string()))
        token_ids = self._ids.take(cache_indices).take(words.codes)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.bounds), token_ids.values
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        if not len(self._words):
            self._check_spacing()
        # Searching in this direction builds the hash table on the small input rather than on the whole cache.
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, super().encode(words.take(misses))])
        # Arrow's memory pool would otherwise retain the buffers of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _check_spacing(self) -> None:
        text_ids, word_ids = super().encode(
            pa.array([_WHITESPACE_PROBE_TEXT])
        ), super().encode(pa.array(_WHITESPACE_PROBE_TEXT.split()))
        if text_ids.flatten() != word_ids.flatten():
            raise ValueError(
                "This tokenizer encodes white space, so drops_white_space must be false."
            )
