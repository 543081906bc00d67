"""Tests for substring deduplication, checked against a brute-force set of previously seen n-grams."""

import re

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    assert_matches_sql,
    make_df,
    make_edge_case_documents,
    random_text,
    texts_by_id,
)
from tickwarden.llm import queries
from tickwarden.llm.substring_dedup import compact_paths, remove_duplicate_substrings

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_dedup(documents, k):
    seen = set()
    for doc_id, text in texts_by_id(documents).items():
        words, removed_positions = WORD_PATTERN.findall(text), set()
        for start in range(len(words) - k + 1):
            ngram = tuple(words[start : start + k])
            if ngram in seen:
                removed_positions.update(range(start, start + k))
            seen.add(ngram)
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def run_dedup(spark, documents, **options):
    return [
        (*row[:3], WORD_PATTERN.findall(row[3]))
        for row in collect_rows(
            remove_duplicate_substrings(make_df(spark, documents), **options)
        )
    ]


def test_matches_brute_force_for_repeats_within_and_across_documents(spark):
    passage = random_text(1, 55)
    base_words = random_text(2, 200).split()
    documents = [
        *make_edge_case_documents(),
        *(
            (
                300 - n,
                f"{random_text(100 + n, n)}\n{passage}\t{random_text(400 + n, 7)}",
            )
            for n in range(120)
        ),
        (1, " ".join(base_words[:120])),
        (2, " ".join(base_words[90:])),
        (3, "  ".join(base_words)),
        (4, " ".join(base_words[:19])),
        (5, " ".join(base_words[:20]).upper()),
        (6, "tick tock " * 50),
        (7, "same " * 21),
    ]
    assert_rows_equal(run_dedup(spark, documents), brute_force_dedup(documents, 20))


@pytest.mark.parametrize("hash_bits", [1, 64])
def test_hash_collisions_do_not_affect_result(spark, hash_bits):
    documents = [(n, random_text(n, 60, vocabulary=6)) for n in range(30)]
    assert_rows_equal(
        run_dedup(spark, documents, k=4, hash_bits=hash_bits),
        brute_force_dedup(documents, 4),
    )


def test_preserves_whitespace_around_remaining_words(spark):
    documents = [(1, " a b\tc\n"), (2, "x\n\na  b c \ny "), (3, "z a b c")]
    result_df = remove_duplicate_substrings(make_df(spark, documents), k=3)
    assert_rows_equal(
        result_df, [(1, 3, 0, " a b\tc\n"), (2, 5, 3, "x\n\ny "), (3, 4, 3, "z ")]
    )


def test_compact_paths_splits_on_source_change_or_position_gap(spark):
    edges = [(9, 0, 1, 5), (9, 1, 1, 6), (9, 2, 1, 7), (9, 3, 2, 0), (9, 10, 1, 15)]
    edges_df = spark.createDataFrame(
        edges, "doc_id long, position int, source_id long, source_position int"
    )
    assert_rows_equal(
        compact_paths(edges_df, k=4),
        [(9, 0, 6, 1, 5), (9, 3, 4, 2, 0), (9, 10, 4, 1, 15)],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, []) == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir), queries.SUBSTRING_DEDUP_SQL, data_dir
    )
