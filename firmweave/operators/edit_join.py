"""Fuzzy join on Levenshtein distance, within blocks of any size.

If one side of a block is small, each text has few candidates and is compared with all of them.
In a large block, texts are compared only if they share a signature. The right text is split into
``max_edits + 3`` segments. At least three of them are unaffected by the edits, and are looked up at the
few offsets in the left text that the edits could have shifted them to. Neither path has false negatives.
"""

from collections.abc import Sequence
from itertools import accumulate, chain, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein, lit

from firmweave.operators.frames import union_all
from firmweave.operators.skew import skew_aware_join, look_up
from firmweave.sizing import LARGE_BLOCK_ROWS
from firmweave.workspace import stage

# With fewer segments, a common word such as "Clinic" could make up an entire signature.
_INTACT_SEGMENTS = 3

# The length difference from the segmented text, and the (index, shift) of each intact segment.
Placement = tuple[int, tuple[tuple[int, int], ...]]


def edit_distance_join(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return all pairs of left and right ``text`` values in the same block that are within ``max_edits`` edits.

    Each input must contain distinct, non-null rows of the blocking keys and ``text``, and is scanned several
    times. The result contains the blocking keys, ``left_text``, ``right_text`` and ``edits``. An edit is the
    insertion, deletion or substitution of one code point.
    """
    sides = union_all(
        [
            left.select(*block_keys, lit(0).alias("side")),
            right.select(*block_keys, lit(1).alias("side")),
        ]
    )
    sizes = sides.groupBy(*block_keys).agg(
        expr("least(count_if(side = 0), count_if(side = 1)) AS smaller_side")
    )
    large_blocks = stage(
        sizes.where(f"smaller_side > {LARGE_BLOCK_ROWS.of(left.sparkSession)}"),
        "crowded",
    )

    def add_signatures(
        df: DataFrame, text_alias: str, placements: list[Placement]
    ) -> DataFrame:
        array_exprs = (
            f"array{(length_delta, *chain(*segments))}"
            for length_delta, segments in placements
        )
        exploded_df = look_up(df, large_blocks, block_keys).selectExpr(
            "*",
            f"explode_outer(IF(smaller_side IS NULL, NULL, array({', '.join(array_exprs)}))) AS placement",
        )
        lengths_df = exploded_df.withColumn(
            "cut_length", expr("length(text) - placement[0]")
        )
        return lengths_df.selectExpr(
            *block_keys,
            f"text AS {text_alias}",
            f"{_signature_sql(max_edits)} AS signature",
        )

    candidates = skew_aware_join(
        add_signatures(left, "left_text", _shifted_placements(max_edits)),
        add_signatures(right, "right_text", _unshifted_placements(max_edits)),
        [*block_keys, "signature"],
    )
    scored_df = candidates.withColumn(
        "edits", levenshtein("left_text", "right_text", max_edits)
    )
    return scored_df.where("edits >= 0").drop("signature").distinct()


def _unshifted_placements(max_edits: int) -> list[Placement]:
    """Return every combination of intact segments at their original offsets in the segmented text."""
    combos = combinations(range(max_edits + _INTACT_SEGMENTS), _INTACT_SEGMENTS)
    return [(0, tuple((segment, 0) for segment in combo)) for combo in combos]


def _shifted_placements(max_edits: int) -> list[Placement]:
    """Return the placement of the first intact segments for every distribution of edits across the segments."""
    segments = range(max_edits + _INTACT_SEGMENTS)
    placements = set()
    for edits in product(product(segments, (-1, 0, 1)), repeat=max_edits):
        shifts = list(
            accumulate(
                sum(delta for index, delta in edits if index == segment)
                for segment in segments
            )
        )
        intact = [segment for segment in segments if segment not in dict(edits)][
            :_INTACT_SEGMENTS
        ]
        placements.add(
            (shifts[-1], tuple((segment, shifts[segment]) for segment in intact))
        )
    return sorted(placements)


def _signature_sql(max_edits: int) -> str:
    """Build SQL that hashes ``cut_length`` and the segments of ``text`` selected by a flattened ``placement``.

    A null placement makes every hash input null, so all texts in a small block share the same signature.
    """
    hash_inputs = ["cut_length"]
    num_segments = max_edits + _INTACT_SEGMENTS
    for i in range(_INTACT_SEGMENTS):
        index = f"placement[{2 * i + 1}]"
        shift = f"placement[{2 * i + 2}]"
        start = f"cut_length * {index} DIV {num_segments}"
        end = f"cut_length * ({index} + 1) DIV {num_segments}"
        hash_inputs += [
            index,
            f"substr(text, int({start} + {shift} + 1), int({end} - {start}))",
        ]
    return f"xxhash64({', '.join(hash_inputs)})"
