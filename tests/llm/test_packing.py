"""Tests that check the configuration LP against known optima and packed sequences against their source documents."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import make_df, make_edge_case_documents, texts_by_id
from tickwarden.llm import queries
from tickwarden.llm.configuration_lp import (
    best_configurations,
    best_fit_decreasing,
    plan_bins,
)
from tickwarden.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tickwarden.llm.tables import materialize

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_chunks(documents, encode, capacity):
    for doc_id, text in texts_by_id(documents).items():
        ids = np.array([*encode(text), 2], "<u4")
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def validate_sequence_lengths(packed_df, capacity):
    """Assert that each sequence's chunks are contiguous and within capacity, and return the sequence lengths."""
    lengths_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert (
            offset == lengths_by_sequence[sequence_id] and offset + length <= capacity
        )
        lengths_by_sequence[sequence_id] += length
    return list(lengths_by_sequence.values())


@settings(deadline=None, max_examples=25)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=20)
)
def test_plan_assigns_each_item_once_within_capacity(counts):
    assigned_counts = Counter()
    for configuration, num_bins in plan_bins(np.array([0, *counts])).items():
        assert num_bins > 0 and 0 < sum(configuration) <= len(counts)
        assigned_counts.update(
            {length: n * num_bins for length, n in Counter(configuration).items()}
        )
    assert assigned_counts == +Counter(dict(enumerate(counts, 1)))


def test_lp_finds_optimum_on_best_fit_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert best_fit_decreasing(Counter(), demand.tolist()).total() == 1100
    assert plan_bins(demand).total() == 900


def test_pricing_solves_knapsack_for_each_length():
    prices = np.array([0, 9, 9, 0.31, 0.45, 9, 9, 0.5, 9, 9, 9])
    demand = np.array([0, 0, 0, 1, 1, 0, 0, 1, 0, 0, 0])
    assert best_configurations(prices, demand) == [(4, 3, 3), (4, 3, 3), (7, 3)]


def test_packing_round_trips_edge_case_documents(spark, ids_of):
    documents = [
        *make_edge_case_documents(),
        *((n, " a" * (n % 140)) for n in range(300)),
    ]
    packed_df = materialize(
        pack_chunks(
            materialize(
                chunk_documents(make_df(spark, documents), capacity=64, end_id=2)
            ),
            capacity=64,
        )
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_chunks(documents, ids_of, 64)
    )
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert sorted(sequences) == list(
        range(len(validate_sequence_lengths(packed_df, 64)))
    )
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    packed_df = pack_chunks(
        make_df(spark, [(1, 0, 6), (2, 0, 4)], PIECES_SCHEMA), capacity=10
    )
    assert_rows_equal(
        packed_df.select("doc_id", "rank", "sequence_id", "offset"),
        [(1, "clash", 0, 0), (2, "clash", 0, 6)],
    )
    with pytest.raises(ValueError, match="1 pieces aren't 1 to 10 tokens long"):
        pack_chunks(make_df(spark, [(1, 0, 11)], PIECES_SCHEMA), capacity=10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(
            materialize(chunk_documents(make_df(spark, []), capacity=64, end_id=2)),
            capacity=64,
        ).count()
        == 0
    )


def test_query_sequence_count_is_within_one_percent_of_lower_bound(
    spark, data_dir, ids_of
):
    packed_df = materialize(queries.sequence_packing(spark, data_dir))
    documents = collect_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(documents, ids_of, 1024)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = validate_sequence_lengths(packed_df, 1024)
    assert len(lengths) <= 1.01 * sum(lengths) / 1024
