"""Tests for PII detection using reference regexes and known cases. All names, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import make_df, make_edge_case_documents
from tickwarden.llm import pii, queries
from tickwarden.llm.label_model import fit_logistic, fit_reliabilities


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def trusted_by_hand(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def spans_to_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_trusted_spans_match_reference_regexes_on_random_input(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-_+ ()0😀",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "x",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 3, 12, 40, 3000])))
        for _ in range(300)
    ]
    spans_df = make_df(spark, enumerate(texts)).select(
        "doc_id", pii.find_trusted_spans(F.col("text"))
    )
    assert {
        doc_id: spans_to_tuples(spans) for doc_id, spans in collect_rows(spans_df)
    } == dict(enumerate(map(trusted_by_hand, texts)))


def test_classifier_detects_pii_missed_by_regexes_and_preserves_non_pii_rows(spark):
    redactions = {
        "😀 write to ann@example.org\ufeff, now": "😀 write to [EMAIL]\ufeff, now",
        "or ann [at] example [dot] org": "or [EMAIL]",
        "both +1 (555) 010-0199 4111111111111111 at once": "both [PHONE] [CARD] at once",
        "inside 10.0.0.1@example.org it is": "inside [EMAIL] it is",
        "ssn: 000-12-3456": "ssn: [NUMBER]",
        "Dear Maria Beispiel, of 12 Imaginary Street.": "Dear [NAME], of [ADDRESS].",
        "password=0a1b2c3d4e5f6a7b8c": "password=[SECRET]",
        "a@b.cd " * 3000: "[EMAIL] " * 3000,
    }
    non_pii_texts = [
        "on 2024-01-31",
        "under the Apache License 2.0.",
        "order 1234567890123",
        "version 999.1.2.3",
    ]
    non_pii_texts += ["1 " * 50_000, "7" * 100_000, "a." * 50_000, "+1" + " " * 100_000]
    unchanged = [
        *(
            (doc_id, text and text.lower())
            for doc_id, text in make_edge_case_documents()
        ),
        *enumerate(non_pii_texts, 100),
    ]
    docs = make_df(spark, [*enumerate(redactions), *unchanged])
    redacted_df = pii.redact(docs, pii.train_classifier(docs))
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [*enumerate(redactions.values()), *unchanged],
    )


def test_label_model_recovers_reliabilities_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.65, 0.6, 0.6])
    y_true = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities, positive_probs = fit_reliabilities(patterns, counts)
    assert reliabilities == pytest.approx(accuracies, abs=0.08)
    y_pred = np.sign(votes @ fit_logistic(patterns, positive_probs, counts))
    assert (y_pred == y_true.ravel()).mean() > (
        np.sign(votes.sum(axis=1) + 0.1) == y_true.ravel()
    ).mean() + 0.04


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [])
    assert pii.find_pii(docs, pii.train_classifier(docs)).collect() == []


def test_query_keeps_all_trusted_spans_and_uses_no_python_udfs(spark, data_dir):
    result_df = queries.personal_data(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    texts = dict(
        collect_rows(queries.load(spark, data_dir, "documents"), "doc_id", "text")
    )
    for doc_id, *counts, digest, spans in collect_rows(result_df):
        trusted_spans = trusted_by_hand(texts.pop(doc_id))
        serialized_spans = [":".join(map(str, span)) for span in trusted_spans]
        assert counts == [
            sum(span[0] == kind for span in trusted_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert not texts
