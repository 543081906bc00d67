"""Tests for incrementally updated token counts, checked against fully re-encoding the edited text."""

import random

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import make_df, make_edge_case_documents, random_text
from tests.llm.test_pii import trusted_by_hand
from tickwarden.llm import queries
from tickwarden.llm.token_counts import apply_edits, index_tokens

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, end: long, replacement: string>>"
)
FRAGMENTS = [*"ab 1.,'\n\xa0é😀", "'s", "ll", "  ", " the", "<|endof", "text|>"]


def test_counts_stay_correct_after_repeated_edits_across_leaf_boundaries(spark, ids_of):
    rng = random.Random(0)

    def make_random_snippet(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: make_random_snippet(80) for doc_id in range(500)}
    index_df = index_tokens(make_df(spark, texts.items()), leaf_bytes=8)
    for max_fragments in (2, 40, 0):
        edits = {}
        for doc_id, text in texts.items():
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
            edits[doc_id] = sorted(
                (start, end, make_random_snippet(max_fragments))
                for start, end in zip(offsets[::2], offsets[1::2])
            )
            for start, end, replacement in reversed(edits[doc_id]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        with_edits_df = index_df.join(
            spark.createDataFrame(list(edits.items()), EDITS_SCHEMA), "doc_id"
        )
        index_df = apply_edits(with_edits_df, F.col("edits"), leaf_bytes=8).checkpoint()
        expected = [(doc_id, text, len(ids_of(text))) for doc_id, text in texts.items()]
        assert_rows_equal(index_df.select("doc_id", "text", "n_tokens"), expected)


def test_handles_edge_case_documents_and_edits(spark, ids_of):
    index_df = index_tokens(make_df(spark, make_edge_case_documents()))
    edits_sql = "array((1000000, 2000000, ' end'), (-5, 2, 'A'), (1, 3, NULL), (0, 3, 'B'), (NULL, 9, 'never'), NULL)"
    edits = F.when(
        F.col("doc_id") != 9004, F.expr(edits_sql).cast(EDITS_SCHEMA.split("edits ")[1])
    )
    expected = []
    for doc_id, text in make_edge_case_documents():
        edited_text = text if doc_id in (None, 9004) else f"AB{(text or '')[3:]} end"
        expected.append(
            (doc_id, len(ids_of(text)), edited_text, len(ids_of(edited_text)))
        )
    assert_rows_equal(
        apply_edits(index_df, edits).select(
            "doc_id", "n_tokens_before", "text", "n_tokens"
        ),
        expected,
    )


def test_small_edit_reencodes_only_small_part_of_long_text(spark):
    edit = F.expr(
        "array(named_struct('start', 70000, 'end', 70003, 'replacement', 'x'))"
    )
    edited_df = apply_edits(
        index_tokens(make_df(spark, [(1, random_text(1, 30_000))])), edit
    )
    assert 0 < edited_df.first().n_reencoded < 600


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_edits(
            index_tokens(make_df(spark, [])),
            F.lit(None).cast(EDITS_SCHEMA.split("edits ")[1]),
        ).count()
        == 0
    )


def test_query_matches_reference_counts_before_and_after_redaction(
    spark, data_dir, ids_of
):
    expected = []
    for doc_id, text in collect_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    ):
        redacted_prefix, last_end = "", 0
        for kind, start, end in trusted_by_hand(text):
            if end > last_end:
                redacted_prefix = (
                    f"{redacted_prefix}{text[last_end:start]}[{kind.upper()}]"
                )
                last_end = end
        original_count = len(ids_of(text))
        expected.append(
            (
                doc_id,
                original_count,
                (
                    len(ids_of(redacted_prefix + text[last_end:]))
                    if last_end
                    else original_count
                ),
            )
        )
    assert_rows_equal(
        queries.redaction_token_counts(spark, data_dir).drop("n_edits", "n_reencoded"),
        expected,
    )
