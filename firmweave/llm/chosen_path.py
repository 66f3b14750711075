"""Chosen Path candidate search (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018).

Each set is represented by the tokens of its MinHash signature. A run starts with all sets in one bucket. Each bucket
samples about 1 / threshold token positions and is split on each of them, so two sets at the threshold share one child
bucket on average, while dissimilar sets are quickly separated. Small buckets are searched by brute force and
oversized ones are split again. Runs are repeated until the target recall holds for the depth reached.

Splitting cannot break up a large group of near-duplicates. An oversized bucket is therefore emitted as one candidate
group if two sampled members have similar signatures, which keeps the expected work on it proportional to its number
of similar pairs.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from firmweave.llm.shingle_sets import (
    SIGNATURE_TOKENS,
    TOKEN_DTYPE,
    find_component_roots,
)
from firmweave.operators.frames import union_all
from firmweave.operators.skew import look_up, with_group_aggregates
from firmweave.workspace import stage

# Counting needs a shuffle but splitting does not, so bucket sizes are only counted after this many consecutive splits.
_SPLITS_PER_LEVEL = 3
# The first wave of runs is sized for this depth. Only sets that go deeper are included in later waves.
_EXPECTED_DEPTH = 9
# Shares of the false negative budget: one for the signature filter, and one each for the first wave and later waves.
_SCREEN_SHARE, _WAVE_SHARE = 1 / 4, 3 / 8

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Similarity search that finds each pair at or above ``threshold`` with probability at least ``recall``.

    Attributes:
        bucket_limit: Maximum number of sets in a bucket that is searched by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 128

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit >= 2
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], the recall in (0, 1), and a bucket must hold a pair."
            )

    def candidates(self, sets_df: DataFrame) -> DataFrame:
        """Group potentially similar sets by their ``signature``, returning distinct ``anchor`` and ``id`` rows.

        Any two sets with the same anchor form a candidate pair, so the output is linear in group size, not quadratic.
        """
        sets_df = sets_df.select("id", "signature")
        group_dfs = []
        completed_runs = 0
        depth = _EXPECTED_DEPTH
        while completed_runs < (required_runs := self.runs_needed(depth)):
            groups_df, members_by_depth = self._run(
                sets_df, range(completed_runs, required_runs)
            )
            logger.info(
                "Runs %d to %d ended at depth %d.",
                completed_runs + 1,
                required_runs,
                max(members_by_depth),
            )
            group_dfs.append(groups_df)
            if not completed_runs and max(members_by_depth) > depth:
                deep_members_df = members_by_depth[depth + _SPLITS_PER_LEVEL]
                sets_df = stage(
                    deep_members_df.select("id", "signature").distinct(), "deep-sets"
                )
            completed_runs = required_runs
            depth = max(depth, *members_by_depth)
        return union_all(group_dfs).distinct()

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the recall for a pair at the threshold after ``depth`` splits."""
        agreement = (
            np.arange(self._least_agreement, SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        )
        extra_child_prob, num_children = math.modf(1 / self.threshold)
        survival_prob = np.ones(len(agreement))
        for _ in range(depth):
            miss_prob = 1 - agreement * survival_prob
            survival_prob = 1 - miss_prob**num_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        if not survival_prob.all():
            raise ValueError(
                "Signatures are too short for this recall at so low a threshold."
            )
        agreement_probs = self._agreement_chances[self._least_agreement :]
        miss_budget = _WAVE_SHARE * (1 - self.recall)
        return next(
            runs
            for runs in count(1)
            if agreement_probs @ (1 - survival_prob) ** runs <= miss_budget
        )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching signature tokens for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, float(self.threshold)
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def _least_agreement(self) -> int:
        """Minimum number of matching tokens for two signatures to count as similar."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances),
                _SCREEN_SHARE * (1 - self.recall),
                side="right",
            )
        )

    def _run(
        self, sets_df: DataFrame, run_ids: range
    ) -> tuple[DataFrame, dict[int, DataFrame]]:
        """Execute several runs together, level by level. Return their candidate groups and bucket members by depth."""
        members_df = self._descend(
            sets_df.withColumn("path", explode(lit(list(run_ids))))
        )
        # Most buckets are singletons by now, so only join signatures back for the sets that share a bucket.
        collisions_df = with_group_aggregates(
            members_df.select("id", "path"), ["path"], members=F.count("*")
        ).where("members > 1")
        paths_df = stage(
            collisions_df.groupBy("id").agg(collect_list("path").alias("paths")),
            "shared-paths",
        )
        members_df = look_up(sets_df, paths_df, ["id"], "inner").select(
            "id", "signature", explode("paths").alias("path")
        )

        small_dfs = []
        dense_dfs = []
        members_by_depth = {}
        for depth in count(_SPLITS_PER_LEVEL, _SPLITS_PER_LEVEL):
            members_by_depth[depth] = members_df = stage(members_df, "buckets")
            oversized_df = stage(self._crowded_buckets(members_df), "crowded")
            if oversized_df.isEmpty():
                return (
                    union_all(
                        [
                            self._brute_force(union_all([*small_dfs, members_df])),
                            *dense_dfs,
                        ]
                    ),
                    members_by_depth,
                )
            flagged_df = look_up(members_df, oversized_df, ["path"])
            small_dfs.append(
                flagged_df.where("is_dense IS NULL").select(*members_df.columns)
            )
            dense_dfs.append(flagged_df.where("is_dense").select("anchor", "id"))
            members_df = self._descend(flagged_df.where("NOT is_dense"))

    def _descend(self, members_df: DataFrame) -> DataFrame:
        """Descend one level. Each split assigns a set to one child bucket per token position its bucket samples."""
        num_children_sql = (
            f"int({1 / self.threshold}D + pmod(xxhash64(path), 65536) / 65536)"
        )
        token_sql = _signature_token_sql(
            "signature", f"int(pmod(xxhash64(path, child), {SIGNATURE_TOKENS}))"
        )
        for _ in range(_SPLITS_PER_LEVEL):
            exploded_df = members_df.selectExpr(
                "id",
                "signature",
                "path",
                f"explode(sequence(1, {num_children_sql})) AS child",
            )
            members_df = exploded_df.selectExpr(
                "id", "signature", f"xxhash64(path, child, {token_sql}) AS path"
            )
        return members_df

    def _crowded_buckets(self, members_df: DataFrame) -> DataFrame:
        """Return each oversized bucket's ``path``, its smallest id as ``anchor``, and an ``is_dense`` flag."""
        sample_key = xxhash64("path", "id")
        buckets_df = members_df.groupBy("path").agg(
            F.count("*").alias("members"),
            F.min("id").alias("anchor"),
            min_by("signature", sample_key).alias("one"),
            max_by("signature", sample_key).alias("other"),
        )
        matches_sql = f"filter(sequence(0, {SIGNATURE_TOKENS - 1}), i -> {_signature_token_sql('one', 'i')} = {_signature_token_sql('other', 'i')})"
        oversized_df = buckets_df.where(col("members") > self.bucket_limit)
        return oversized_df.selectExpr(
            "path",
            "anchor",
            f"size({matches_sql}) >= {self._least_agreement} AS is_dense",
        )

    def _brute_force(self, members_df: DataFrame) -> DataFrame:
        """Compare all pairs of signatures within each small bucket and group the similar ones."""
        min_agreement = self._least_agreement

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, signatures = batch["bucket"].flatten().flatten()
                offsets = batch["bucket"].offsets.to_numpy()
                anchors = np.empty(len(ids), np.int64)
                for start, end in zip(offsets, offsets[1:]):
                    tokens = np.frombuffer(
                        b"".join(signatures[start:end].to_pylist()), TOKEN_DTYPE
                    ).reshape(end - start, -1)
                    agreement = (tokens[:, None] == tokens).sum(axis=2, dtype=np.uint8)
                    anchors[start:end] = start + find_component_roots(
                        agreement >= min_agreement
                    )
                grouped_indices = np.flatnonzero(np.bincount(anchors)[anchors] > 1)
                yield pa.record_batch(
                    {
                        "anchor": ids.take(anchors[grouped_indices]),
                        "id": ids.take(grouped_indices),
                    }
                )

        buckets_df = members_df.groupBy("path").agg(
            sort_array(collect_list(struct("id", "signature"))).alias("bucket")
        )
        schema = members_df.selectExpr("id AS anchor", "id").schema
        return (
            buckets_df.where("size(bucket) > 1")
            .select("bucket")
            .mapInArrow(search_partition, schema)
        )


def _signature_token_sql(signature: str, position: str) -> str:
    return f"substring({signature}, {position} * {TOKEN_DTYPE.itemsize} + 1, {TOKEN_DTYPE.itemsize})"
