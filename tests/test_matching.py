"""Tests that compare similarity joins and clustering with brute force on random synthetic texts and graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from firmweave import sizing
from firmweave.operators.components import connected_components
from firmweave.operators.edit_join import edit_distance_join
from firmweave.operators.frames import create_local_dataframe
from firmweave.operators.gram_join import find_similar_texts
from firmweave.plans.match_keys import extract_all_names
from firmweave.plans.names import near_duplicate_names
from firmweave.sources.tables import SourceTables
from tests.conftest import new_session
from tests.tables import to_multiset


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def add_typos(rng: random.Random, text: str, alphabet: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(any_spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abcé 🙂"
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in range(22)]
    left_rows, right_rows = (
        {
            (rng.randrange(2), add_typos(rng, base_text, alphabet, rng.randrange(3)))
            for base_text in base_texts * 8
        }
        for _ in range(2)
    )
    input_dfs = (
        create_local_dataframe(any_spark, rows, "block int, text string")
        for rows in (left_rows, right_rows)
    )
    expected = [
        (block_a, a, b, edit_distance(a, b))
        for (block_a, a), (block_b, b) in product(left_rows, right_rows)
        if block_a == block_b
    ]
    assert to_multiset(edit_distance_join(*input_dfs, ["block"], max_edits)) == Counter(
        pair for pair in expected if pair[3] <= max_edits
    )


def reference_similar_pairs(texts: set[str], min_similarity: float) -> Counter:
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in sorted(texts)
        if len(text) >= 3
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    return Counter(pair for pair in pairs if pair[2] >= min_similarity)


@pytest.mark.parametrize("least", [0.6, 0.8])
def test_ngram_join_has_high_recall_and_no_false_positives(any_spark, least):
    rng = random.Random(0)
    alphabet = "abcdefghijklmnopé🙂 \n"
    base_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(2, 70))) for _ in range(60)
    ]
    texts = {
        add_typos(rng, base_text, alphabet, rng.randrange(3))
        for base_text in base_texts * 5
    }
    texts |= {
        f"the one and only chain store {''.join(rng.choices(alphabet, k=n % 9))}"
        for n in range(300)
    }
    texts |= {"aaa", "aaaa", "ab", "", "x" * 5000 + "yz" * 3, "x" * 9 + "yzyz"}
    df = create_local_dataframe(
        any_spark, [(text,) for text in [*texts, "aaa", None]], "text string"
    )
    actual = to_multiset(find_similar_texts(df, least))
    expected = reference_similar_pairs(texts, least)
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected) > 300


def test_near_duplicate_names_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    names = extract_all_names(SourceTables.read(spark, data_dir)).collect()
    expected = reference_similar_pairs(
        {row.name.strip(" \t\r\n").lower() for row in names}, 0.8
    )
    actual = to_multiset(near_duplicate_names(spark, data_dir))
    assert actual <= expected
    assert len(actual) >= 0.9 * len(expected) > 0


def reference_connected_components(edges: list[tuple[str, str]]) -> Counter:
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(component), len(component)) for node, component in components.items()
    )


@pytest.mark.parametrize("last_edges", [0, 40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, last_edges):
    rng = random.Random(0)
    chain = [f"chain{i}" for i in rng.sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:]),
        *((f"leaf{i}", "hub") for i in range(200)),
        *(
            (f"node{rng.randrange(200)}", f"node{rng.randrange(200)}")
            for _ in range(120)
        ),
        *[("loop", "loop"), ("a", "b"), ("b", "a")],
    ]
    session = new_session(spark, {sizing.FINAL_PASS_EDGES.setting: last_edges})
    assert to_multiset(
        connected_components(
            create_local_dataframe(session, edges, "a string, b string")
        )
    ) == reference_connected_components(edges)
