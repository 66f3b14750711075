"""Helpers for processing Arrow batches of text in bounded memory."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tokenizing a text uses about 20x its size in memory, so batches are processed in slices of about this many bytes.
SLICE_BYTES = 2 * 2**20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded tokens (words or lines). Text ``i`` has ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.diff(offsets(values)[self.bounds])


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into consecutive slices, each exceeding ``SLICE_BYTES`` by at most the size of its last text."""
    starts = offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split each text into words on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    return _parts(token_lists, pc.not_equal(token_lists.flatten(), ""))


def split_lines(texts: pa.Array) -> TokenizedBatch:
    """Split each text into its non-blank lines, without trimming them. A null text has no lines."""
    token_lists = pc.split_pattern(texts.fill_null(""), "\n")
    return _parts(
        token_lists, pc.not_equal(pc.ascii_ltrim_whitespace(token_lists.flatten()), "")
    )


def _parts(token_lists: pa.ListArray, keep_mask: pa.BooleanArray) -> TokenizedBatch:
    encoded = token_lists.flatten().filter(keep_mask).dictionary_encode()
    bounds = offsets(keep_mask.to_numpy(zero_copy_only=False))[
        token_lists.offsets.to_numpy()
    ]
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), bounds)
