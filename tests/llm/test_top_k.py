"""Tests for pruned top-k inner product search against a brute-force reference."""

import numpy as np
import pyarrow as pa

from tests.compare import assert_rows_equal
from tests.llm.corpora import assert_matches_sql, make_df
from tickwarden.llm import queries, top_k
from tickwarden.llm.top_k import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, every, k):
    for query_id, query in vectors[::every]:
        scores = [
            (-int(np.dot(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_matches_brute_force_across_shards_and_blocks_with_skewed_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(2400, 12))
        * np.geomspace(30, 2, 12)
        * rng.lognormal(size=(2400, 1))
    ).astype(int)
    matrix[rng.random(2400) < 1 / 3] = matrix[np.abs(matrix).sum(axis=1).argmax()]
    matrix[20] = 0
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, vectors, VECTORS_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        k=5,
        shard_size=600,
        block_size=50,
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, every=20, k=5))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 0.0, 9.0]),
        (4, [0.5, 0.0]),
        (4, [0.25, 0.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [np.inf, 1.0]),
        (9, [1e30, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_df(spark, rows, "vec_id long, embedding array<float>").withColumn(
        "vector", quantize("embedding", 256)
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (0, 5, 7)"), vectors_df, k=5, shard_size=2
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 32768), (0, 2, 4, 32768), (0, 3, 2, 0), (0, 4, 3, -65536)]
    )


def test_pruning_skips_most_pairs(monkeypatch):
    matrix = (
        np.random.default_rng(1).normal(size=(3050, 32)) * np.geomspace(100, 5, 32)
    ).astype(int)
    columns = {
        "vec_id": range(3050),
        "vector": matrix.tolist(),
        "norm": np.linalg.norm(matrix, axis=1),
    }
    tile = pa.record_batch(columns | {"floor": [-np.inf] * 50 + [None] * 3000})
    pair_counts, original_scores = [], top_k._scores
    monkeypatch.setattr(
        top_k,
        "_scores",
        lambda *args: pair_counts.append(len(args[1])) or original_scores(*args),
    )
    _, _, top_scores = top_k._search_tile(np.eye(32)[:, :16], 5, tile)
    assert sorted(top_scores) == sorted(
        np.sort(matrix[:50] @ matrix[50:].T)[:, -5:].ravel()
    )
    assert sum(pair_counts) < 0.02 * 50 * 3000


def test_empty_input_returns_no_rows(spark):
    assert (
        top_inner_products(
            make_df(spark, [], VECTORS_SCHEMA), make_df(spark, [], VECTORS_SCHEMA), k=5
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.top_k_inner_products(spark, data_dir),
        queries.TOP_K_INNER_PRODUCTS_SQL,
        data_dir,
    )
