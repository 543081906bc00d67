"""Tests for near-duplicate grouping, checked against exact all-pairs Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    random_text,
    make_string_array,
    texts_by_id,
)
from tickwarden.llm import queries, ragged
from tickwarden.llm.components import connected_components, label_components
from tickwarden.llm.minhash import MinHash
from tickwarden.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tickwarden.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedBatch

MINHASH = MinHash(shingle_words=3, threshold=Fraction(85, 100))


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(documents):
    shingles = {}
    for doc_id, text in texts_by_id(documents).items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, 1) if words else 0)
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= 85 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_components(shingles, edges).items()
    ]


def apply_random_edits(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"typo{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_for_threshold_transitivity_and_edge_cases(spark):
    words = [f"n{i}" for i in range(400)]
    documents = [
        *make_edge_case_documents(),
        (1, " ".join(words[:22])),
        (2, " ".join(words[:19])),
        (3, " ".join(words[4:22])),
        *(
            (50 - step, " ".join(words[100 + 6 * step : 200 + 6 * step]))
            for step in range(20)
        ),
        (60, "Two  WORDS"),
        (61, "two words"),
        (62, "two words more"),
        (63, "É"),
        (64, "é"),
        (65, "a b c " * 3),
        (66, "a b c " * 9),
    ]
    result = collect_rows(
        find_near_duplicate_groups(make_df(spark, documents), MINHASH)
    )
    assert_rows_equal(result, brute_force_duplicate_groups(documents))
    assert {
        (2, 17, 1, False),
        (3, 16, 3, True),
        (50, 98, 31, False),
        (9002, 0, 9002, True),
    } <= set(result)


def test_groups_larger_than_block_size_stay_connected(spark, as_if_huge):
    base_text = random_text(1, 150)
    documents = [
        (n, apply_random_edits(base_text, n, edits=n % 6)) for n in range(1, 200)
    ]
    documents += [
        (
            200 + n,
            apply_random_edits(apply_random_edits(base_text, 0, edits=6), n, edits=1),
        )
        for n in range(40)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(make_df(spark, documents), MINHASH, block_size=16),
        brute_force_duplicate_groups(documents),
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(40)
        for start in (0, 30)
    ]
    _, _, signatures = minhash.sketch(
        TokenizedBatch(make_string_array(texts), WHITESPACE_LOWERCASE_TABLE)
    )
    estimates = minhash.estimate(
        ragged.to_binary(
            signatures.ravel(), np.arange(len(texts) + 1) * signatures.shape[1]
        )
    )
    assert np.diagonal(estimates, 1)[0::2].mean() == pytest.approx(0.5, abs=0.03)
    assert np.diagonal(estimates, 1)[1::2].mean() == pytest.approx(0.0, abs=0.03)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    expected = reference_components(range(403), edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "id long, other long")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )
    adjacency = np.eye(403, dtype=bool)
    adjacency[tuple(zip(*edges))] = True
    assert label_components(adjacency | adjacency.T).tolist() == list(expected.values())


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = random_text(1, 300)
    docs = make_df(
        spark,
        [
            (1, base_text),
            (1, base_text),
            (2, apply_random_edits(base_text, 2, 1)),
            (3, None),
            (4, None),
            (None, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df, docs.filter("doc_id != 2").distinct())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    documents = collect_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert_rows_equal(
        queries.minhash_near_duplicates(spark, data_dir),
        brute_force_duplicate_groups(documents),
    )
