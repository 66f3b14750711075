import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from firmweave.llm.chosen_path import ChosenPathSearch
from firmweave.llm.jaccard_join import cluster_by_jaccard, remove_near_duplicates
from firmweave.llm.jobs import link_near_duplicates
from firmweave.llm.shingle_sets import (
    TOKEN_DTYPE,
    intersection_sizes,
    shingle_set,
    signature,
)
from firmweave.llm.verification import BLOCK_SHINGLES
from firmweave.operators.frames import create_local_dataframe
from firmweave.workspace import ship_library
from tests.conftest import LARGE_DATA_SETTINGS, new_session
from tests.llm.corpus import (
    assert_reserved_columns_preserved,
    documents,
    split_words,
    generate_text,
    word_ngrams,
    read_sample_rows,
    with_reserved_columns,
    words,
)
from tests.metrics import counted_shuffles
from tests.tables import to_multiset


def reference_jaccard_join(texts: dict[int, str | None]) -> Counter:
    shingles_by_doc = {
        doc_id: word_ngrams(text, 5) or {tuple(split_words(text)) or text}
        for doc_id, text in texts.items()
        if text is not None
    }
    link_counts = Counter()
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles_by_doc.items(), 2):
        if 5 * (overlap := len(set_a & set_b)) >= 4 * (
            len(set_a) + len(set_b) - overlap
        ):
            link_counts.update([id_a, id_b])
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in texts
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for position, word in zip(
        rng.sample(range(len(edited)), num_edits), words(rng, num_edits)
    ):
        edited[position] = word
    return edited


def make_signatures_df(spark, texts: list[list[str]]):
    ship_library(spark)
    rows = [
        (doc_id, signature(shingle_set(" ".join(tokens), 5)))
        for doc_id, tokens in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, "id long, signature binary")


def make_near_duplicate_corpus() -> dict[int, str]:
    rng = random.Random(0)
    template = words(rng, 150)
    prefix = words(rng, 60)
    chain_words = words(rng, 400)
    texts = [apply_random_edits(rng, template, rng.randrange(4)) for _ in range(90)]
    texts += [prefix + words(rng, 25) for _ in range(60)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 7)]
    texts += [
        apply_random_edits(rng, original, num_edits)
        for original in (words(rng, 90) for _ in range(30))
        for num_edits in (0, 1, 2)
    ]
    texts += rng.choices(texts, k=40)
    return dict(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark):
    corpus = make_near_duplicate_corpus()
    session = new_session(spark, LARGE_DATA_SETTINGS | {BLOCK_SHINGLES.setting: 30_000})
    clusters_df = cluster_by_jaccard(
        documents(session, corpus.items()), ChosenPathSearch(bucket_limit=16)
    )
    assert to_multiset(clusters_df) == reference_jaccard_join(corpus)


def test_clusters_without_link_counts_match_brute_force(spark):
    corpus = make_near_duplicate_corpus()
    session = new_session(spark, {BLOCK_SHINGLES.setting: 30_000})
    clusters_df = cluster_by_jaccard(
        documents(session, corpus.items()), count_links=False
    )
    assert to_multiset(clusters_df) == Counter(
        (doc_id, class_id) for doc_id, class_id, _ in reference_jaccard_join(corpus)
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert to_multiset(
        link_near_duplicates(spark, sample_dir)
    ) == reference_jaccard_join(texts)


def test_edge_case_texts_and_similarity_at_threshold(spark):
    nine_words = "a b c d e f g h i"
    long_text = generate_text("long", 12_000)
    texts = [
        None,
        None,
        "",
        "",
        "?!",
        "...",
        "Two words",
        "two, WORDS!",
        "two words more",
        nine_words,
        nine_words[:-2],
        nine_words[4:],
    ]
    texts += [
        long_text,
        f"{long_text} The end.",
        f"{long_text[: len(long_text) // 2]} {generate_text('other half', 6_000)}",
    ]
    rows = [*enumerate(texts), (6, "Two words"), (None, "Two words")]
    actual = to_multiset(
        cluster_by_jaccard(with_reserved_columns(documents(spark, rows)))
    )
    assert actual == reference_jaccard_join(dict(enumerate(texts)))
    assert {
        (1, 1, 0),
        (3, 2, 1),
        (7, 6, 1),
        (10, 9, 1),
        (11, 11, 0),
        (13, 12, 1),
        (14, 14, 0),
    } < set(actual)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text("copied", 20)
    rows = [
        (5, text),
        (2, f"{text} More."),
        (2, f"{text} More."),
        (9, text),
        (None, text),
        (None, text),
        (7, None),
    ]
    rows += [(8, generate_text("one")), (8, generate_text("other"))]
    deduplicated_df = remove_near_duplicates(
        with_reserved_columns(documents(spark, rows))
    )
    assert to_multiset(deduplicated_df, "doc_id") == {
        (2,): 1,
        (None,): 2,
        (7,): 1,
        (8,): 1,
    }
    assert_reserved_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []


def test_meets_target_recall_for_pairs_at_threshold(spark):
    rng = random.Random(1)
    texts = [
        text
        for original in (words(rng, 104) for _ in range(1500))
        for text in (original, original[:84])
    ]
    groups = defaultdict(set)
    for anchor, member in (
        ChosenPathSearch(recall=0.9)
        .candidates(make_signatures_df(spark, texts))
        .collect()
    ):
        groups[anchor].add(member)
    assert all(members == {anchor, anchor + 1} for anchor, members in groups.items())
    assert len(groups) >= 0.9 * 1500


def test_clustering_shuffle_scales_linearly_with_cluster_size(spark):
    rng = random.Random(2)
    session = new_session(spark, {BLOCK_SHINGLES.setting: 10_000})
    shuffle_sizes = []
    template = words(rng, 300)
    for size in (500, 2000):
        texts = (
            " ".join(apply_random_edits(rng, template, 1 + i % 3)) for i in range(size)
        )
        with counted_shuffles(session, shuffle_sizes):
            actual = to_multiset(
                cluster_by_jaccard(documents(session, enumerate(texts))),
                "class_id",
                "n_links",
            )
        assert actual == {(0, size - 1): size}
    assert shuffle_sizes[1] < 5 * shuffle_sizes[0]


def test_deduplication_shuffle_scales_linearly_for_star_shaped_cluster(spark):
    rng = random.Random(3)
    session = new_session(spark, {BLOCK_SHINGLES.setting: 10_000})
    shuffle_sizes = []
    original = words(rng, 300)
    for size in (500, 2000):
        # With four edits, a copy has Jaccard similarity of about 0.87 to the original but only 0.77 to other copies.
        texts = [original, *(apply_random_edits(rng, original, 4) for _ in range(size))]
        with counted_shuffles(session, shuffle_sizes):
            retained_ids = to_multiset(
                remove_near_duplicates(
                    documents(session, enumerate(map(" ".join, texts)))
                ),
                "doc_id",
            )
        assert retained_ids == {(0,): 1}
    assert shuffle_sizes[1] < 5 * shuffle_sizes[0]


def test_runs_needed_increases_with_depth_and_recall():
    assert (
        ChosenPathSearch(recall=0.9).runs_needed(8)
        < ChosenPathSearch().runs_needed(8)
        < ChosenPathSearch().runs_needed(16)
    )
    assert ChosenPathSearch(threshold=1).runs_needed(8) == 1
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathSearch(recall=1)


def test_signatures_estimate_jaccard_similarity_of_large_sets():
    shingles = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    full_signature, half_signature = (
        np.frombuffer(signature(np.sort(subset)), TOKEN_DTYPE)
        for subset in (shingles, shingles[:25_000])
    )
    assert (full_signature == half_signature).mean() == pytest.approx(0.5, abs=0.15)


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(9000, size=size, dtype=np.uint64))
        for size in [1, 50, *[5000] * 25]
    ]
    sizes = intersection_sizes(sets)
    assert all(
        sizes[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
