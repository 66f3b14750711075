"""MinHash sketches of character trigram sets, vectorised over Arrow batches.

A sketch needs about a hundred hashes per trigram. Spark would interpret these one at a time in higher-order
functions, whereas NumPy needs only one multiplication over the batch per hash function.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from firmweave.functions.similarity import GRAM_LENGTH

# Probability that a pair at the similarity threshold collides in a single LSH band. Lower values mean more bands
# and fewer false positives.
_BAND_RECALL = 0.25
_CODE_POINT_BITS = 21
# Leave room to pack the text index and trigram hash into 64 bits, so that a single sort finds the duplicates.
_HASH_BITS = 40
# Multipliers from the SplitMix64 finaliser.
_HASH_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Serialise the helpers with the UDF so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trigram_sketch(text: Column | str, min_similarity: float, recall: float) -> Column:
    """Return a struct with the ``size``, 64-bit ``bitmap`` and LSH band hashes (``blocks``) of a text's trigram set.

    Two texts with Jaccard similarity ``min_similarity`` share a block with probability at least ``recall``. Every
    text must contain at least one trigram.
    """
    band_size = max(1, round(math.log(_BAND_RECALL, min_similarity)))
    num_bands = math.ceil(math.log(1 - recall, 1 - min_similarity**band_size))
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, band_size), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("size int, bitmap bigint, blocks array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        gram_hashes, sizes = _hash_trigram_sets(texts.to_pylist())
        offsets = np.cumsum(sizes) - sizes
        bitmaps = np.bitwise_xor.reduceat(np.uint64(1) << (gram_hashes % 64), offsets)
        columns = [
            sizes.astype(np.int32),
            bitmaps.view(np.int64),
            _compute_band_hashes(gram_hashes, offsets, multipliers),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "bitmap", "blocks"])

    return sketch(text)


def _hash_trigram_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct trigram hashes, concatenated into one array, and the number of hashes per text."""
    code_points = np.frombuffer(
        "".join(texts).encode("utf-32-le"), dtype=np.uint32
    ).astype(np.uint64)
    text_indices = np.arange(len(texts)).repeat(
        [len(text) - GRAM_LENGTH + 1 for text in texts]
    )
    starts = np.arange(len(text_indices)) + (GRAM_LENGTH - 1) * text_indices
    grams = sum(
        code_points[starts + offset] << (_CODE_POINT_BITS * offset)
        for offset in range(GRAM_LENGTH)
    )
    packed_keys = np.sort(
        (text_indices.astype(np.uint64) << _HASH_BITS)
        | (_mix_hashes(grams) % 2**_HASH_BITS)
    )
    distinct_keys = packed_keys[np.append(True, packed_keys[1:] != packed_keys[:-1])]
    return distinct_keys % 2**_HASH_BITS, np.bincount(
        (distinct_keys >> _HASH_BITS).astype(np.int64)
    )


def _compute_band_hashes(
    gram_hashes: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
) -> pa.ListArray:
    """Compute one hash per text and LSH band by combining the MinHash values for the band's multipliers."""
    num_bands = len(multipliers)
    num_texts = len(offsets)
    band_hashes = np.zeros((num_bands, num_texts), dtype=np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        band_hashes[band] = _mix_hashes(
            band_hashes[band] + np.minimum.reduceat(gram_hashes * multiplier, offsets)
        )
    return pa.ListArray.from_arrays(
        np.arange(num_texts + 1) * num_bands, band_hashes.T.ravel().view(np.int64)
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MIX_CONSTANTS:
        values = (values ^ (values >> 30)) * np.uint64(multiplier)
    return values ^ (values >> 31)
