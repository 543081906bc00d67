"""Tests for the FM-index and benchmark contamination detection, checked against brute-force scans."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    assert_matches_sql,
    make_df,
    make_edge_case_documents,
    random_text,
    texts_by_id,
)
from tickwarden.llm import queries
from tickwarden.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tickwarden.llm.fm_index import FMIndex, build_suffix_array

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(documents, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in texts_by_id(documents).items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), sorted(map(str, matched_item_ids)), len(
            matched_positions
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=50),
    st.integers(1, 9),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(segment, repeats, pattern):
    text = segment * repeats
    assert build_suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text, int), alphabet_size=5, sample_rate=4)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([len(pattern)]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    passage_words = random_text(1, 40).split()
    ngram_text = random_text(2, 13)
    items = [
        (9, " ".join(passage_words[:25])),
        (10, " ".join(passage_words[10:])),
        (11, ngram_text),
        (11, "Lone"),
        (12, None),
        (13, "?!"),
    ]
    items += [(None, "nameless item"), (14, "short one"), (14, "short one")]
    documents = [
        *make_edge_case_documents(),
        (1, ", ".join(passage_words)),
        (2, " ".join(passage_words[:12])),
        (3, " ".join(passage_words[12:20])),
        (4, f"{ngram_text} {random_text(3, 247)}"),
        (5, f"{ngram_text} {random_text(3, 248)}"),
        (6, "SHORT-one; a nameless item, short"),
        (7, "one"),
    ]
    contamination_df = find_contamination(
        make_df(spark, documents),
        make_df(spark, items, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    assert_rows_equal(
        contamination_df.drop("spans"), brute_force_contamination(documents, items)
    )


def test_spans_are_merged_and_use_code_point_offsets(spark):
    documents = [(1, "😀é: a b c d, x a B c!")]
    items = [(1, "a b c"), (2, "b c d")]
    [(spans,)] = collect_rows(
        find_contamination(
            make_df(spark, documents), make_df(spark, items, BENCHMARK_SCHEMA)
        ),
        "spans",
    )
    assert [documents[0][1][span["start"] : span["end"]] for span in spans] == [
        "a b c d",
        "a B c",
    ]
    cleaned_df = remove_contaminated_spans(
        make_df(spark, [*documents, (2, "b c"), (3, None)]),
        make_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert_rows_equal(cleaned_df, [(1, "😀é: , x !"), (2, "b c"), (3, "")])


def test_only_contaminated_documents_are_dropped(spark):
    docs = make_df(
        spark, [(1, "a b c"), (2, "a b c " + random_text(1, 100)), (3, None)]
    )
    decontaminated_df = drop_contaminated(
        docs, make_df(spark, [(1, "a b c")], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(decontaminated_df, docs.filter("doc_id > 1"))


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    contamination_df = find_contamination(
        make_df(spark, [(1, "a")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(contamination_df, [(1, 1, [], [], 0, False)])


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        queries.BENCHMARK_CONTAMINATION_SQL,
        data_dir,
    )
