"""Test the CRF against brute force, and toxicity scoring on injected words and held-out labels. Insults are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    random_text,
    make_string_array,
)
from tickwarden.llm import queries, ragged
from tickwarden.llm.crf import fit_tagger, forward_backward
from tickwarden.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    tag_words,
    train_toxicity,
)
from tickwarden.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, TokenizedBatch

LABELS_SCHEMA = "doc_id long, toxic int"
EXAMPLES = [
    (n, f"{random_text(n, 30)} {'grobnik' * (n % 4 == 0)} {random_text(-n - 500, 30)}")
    for n in range(120)
]
EXAMPLE_LABELS = [
    *((n, int(n % 4 == 0)) for n in range(120)),
    (0, 0),
    (9004, None),
    (None, 1),
    (9001, 0),
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_toxicity(
        make_df(spark, EXAMPLES + make_edge_case_documents()),
        make_df(spark, EXAMPLE_LABELS, LABELS_SCHEMA),
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.floats(-8, 8), max_size=7), min_size=1, max_size=3),
    st.floats(-5, 5),
)
def test_forward_backward_matches_brute_force(sequences, cohesion):
    marginals = []
    expected_pairs = 0.0
    log_partition = 0.0
    for emissions in sequences:
        tag_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
        pair_counts = np.array(
            [sum(a * b for a, b in pairwise(tags)) for tags in tag_sequences]
        )
        weights = np.exp(tag_sequences @ emissions + cohesion * pair_counts)
        marginals += list(weights @ tag_sequences / weights.sum())
        expected_pairs = expected_pairs + weights @ pair_counts / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    result = forward_backward(
        np.concatenate(sequences),
        ragged.lengths_to_bounds(list(map(len, sequences))),
        cohesion,
    )
    assert [*result[0], *result[1:]] == pytest.approx(
        [*marginals, expected_pairs, log_partition]
    )


def test_tagger_learns_context_dependent_toxicity():
    texts = [
        f"{random_text(n, 9)} {'grobnik face' if n % 3 == 0 else 'kind face'} {random_text(n + 99, 9)}"
        for n in range(90)
    ]
    toxic_mask = np.array(
        [
            n % 3 == 0 and position in (9, 10)
            for n in range(90)
            for position in range(20)
        ]
    )
    model = fit_tagger(
        TokenizedBatch(make_string_array(texts), ALPHANUMERIC_LOWERCASE_TABLE),
        toxic_mask,
    )
    marginals = model.marginals(
        TokenizedBatch(
            make_string_array(["a grobnik face", "a face", "grobnik", "face"]),
            ALPHANUMERIC_LOWERCASE_TABLE,
        )
    )
    assert (marginals[[0, 1, 2, 3, 4, 6]] > 0.5).tolist() == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_benign_words_in_near_duplicate_toxic_texts_are_not_tagged():
    texts = [text for _, text in EXAMPLES] + [
        f"quite a harmless remark grobnik {n}" for n in range(50)
    ]
    words = TokenizedBatch(make_string_array(texts), ALPHANUMERIC_LOWERCASE_TABLE)
    tagged_indices = np.flatnonzero(
        tag_words(words, np.array(["grobnik" in text for text in texts]))
    )
    assert {words.phrase(i, i + 1) for i in tagged_indices} == {b"grobnik"}


def test_flags_insults_in_unicode_and_long_texts_but_not_edge_case_rows(spark, tagger):
    toxic_texts = {1: "😀 é, GROBNIK!", 2: random_text(7, 60_000) + " grobnik"}
    docs_df = make_df(spark, [*make_edge_case_documents(), *toxic_texts.items()])
    scored_rows = collect_rows(score_toxicity(docs_df, tagger))
    assert len(scored_rows) == len(make_edge_case_documents()) + 2
    for doc_id, score, spans in scored_rows:
        assert 0 <= score <= 1 and (score >= 0.5) == (doc_id in toxic_texts)
        assert [
            toxic_texts[doc_id][span["start"] : span["end"]].lower() for span in spans
        ] == ["grobnik"] * (doc_id in toxic_texts)
    assert (9001, 0.0, []) in scored_rows and (9002, 0.0, []) in scored_rows
    filtered_df = drop_toxic(docs_df, tagger)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(make_edge_case_documents()),
    )


def test_scoring_and_training_handle_empty_input(spark, tagger):
    assert score_toxicity(make_df(spark, []), tagger).count() == 0
    untrained_tagger = train_toxicity(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_df(spark, EXAMPLES), untrained_tagger)
        .filter("score >= 0.5")
        .count()
        == 0
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, tagger):
    docs_df = make_df(spark, (EXAMPLES + make_edge_case_documents())[::-1]).repartition(
        7
    )
    retrained_tagger = train_toxicity(
        docs_df, make_df(spark, EXAMPLE_LABELS[::-1], LABELS_SCHEMA).repartition(3)
    )
    assert all(map(np.array_equal, retrained_tagger, tagger))


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = make_df(spark, EXAMPLES)
    labels_df = make_df(spark, EXAMPLE_LABELS, LABELS_SCHEMA)
    flipped_df = labels_df.withColumn(
        "toxic", F.expr("IF(crc32(CAST(doc_id AS STRING)) % 5 = 0, 1 - toxic, toxic)")
    )
    assert np.array_equal(
        queries.train_toxicity_tagger(docs_df, labels_df).weights,
        queries.train_toxicity_tagger(docs_df, flipped_df).weights,
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.load(spark, data_dir, "labels"), "doc_id"
    )
    predicted, actual = np.array(
        collect_rows(scored_df.filter("held_out"), "predicted", "toxic")
    ).T
    assert (predicted == actual).mean() >= 0.93
    assert (
        actual[predicted == 1].mean() >= 0.85 and predicted[actual == 1].mean() >= 0.6
    )
