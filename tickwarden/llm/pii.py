"""PII detection by weak supervision, using only built-in Spark functions. No Python runs on the executors.

Regex, gazetteer and context labeling functions vote on high-recall candidates. One aggregation counts the distinct
combinations of votes and features in the corpus; their cardinality is bounded by the labeling functions, not by the
data size. Expectation-maximization estimates each function's reliability from those counts, and the resulting soft
labels train the span classifier.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.evaluation import bind_once
from tickwarden.llm import pii_labelers as labelers
from tickwarden.llm.label_model import fit_logistic, fit_reliabilities
from tickwarden.llm.spans import find_matches, build_placeholder_edits, replace
from tickwarden.llm.tables import text_or_empty
from tickwarden.operators.joins import repartition_if_small

PII_KINDS = list(labelers.CANDIDATE_PATTERNS)


class SpanClassifier(NamedTuple):
    """Estimated labeling function reliabilities, and the classifier weights for the votes and other features."""

    reliabilities: dict[str, float]
    weights: list[float]


def train_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on all PII candidates in the `text` column. If there are none, the classifier rejects everything."""
    matches = repartition_if_small(docs.select("text")).select(
        F.inline(find_matches(text_or_empty(), labelers.ANY_CANDIDATE_PATTERN))
    )
    candidate = F.col("kind"), F.col("value"), F.col("before")
    votes = labelers.apply_labeling_functions(*candidate)
    feature_cols = labelers.extract_features(*candidate)
    pattern_counts = (
        matches.withColumn("kind", labelers.infer_pii_kind(F.col("value")))
        .groupBy(*votes.values(), *feature_cols)
        .count()
    )
    rows = np.array(sorted(pattern_counts.collect()), float).reshape(
        -1, len(votes) + len(feature_cols) + 1
    )
    labeled_rows = rows[rows[:, : len(votes)].any(axis=1)]
    features = labeled_rows[:, :-1]
    counts = labeled_rows[:, -1]
    reliabilities, soft_labels = fit_reliabilities(features[:, : len(votes)], counts)
    return SpanClassifier(
        dict(zip(votes, reliabilities.tolist())),
        fit_logistic(features, soft_labels, counts).tolist(),
    )


def find_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's `doc_id` and the `spans` that `find_pii_spans` detects in its text.

    Null or empty texts have no spans, and long texts are not truncated. Rows are processed independently, including
    duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return texts.select(
        "doc_id", find_pii_spans(text_or_empty(), classifier).alias("spans")
    )


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`. Null texts and other columns are unchanged."""
    text = F.make_valid_utf8("text")
    return docs.withColumn(
        "text",
        replace(
            text, build_placeholder_edits(find_pii_spans(text_or_empty(), classifier))
        ),
    )


def find_trusted_spans(text: Column) -> Column:
    """Return validated matches of `TRUSTED_PATTERNS`, which bypass the classifier, sorted as in `find_pii_spans`."""

    def find_by_kind(text: Column, kind: str) -> Column:
        required_substring, pattern, is_valid = labelers.TRUSTED_PATTERNS[kind]
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match.value)
        )
        spans = F.transform(
            valid_matches, lambda match: _make_span(match, F.lit(kind), learned=False)
        )
        return F.when(text.contains(required_substring), spans).otherwise(F.array())

    return bind_once(
        text,
        lambda bound: F.sort_array(
            F.concat(*(find_by_kind(bound, kind) for kind in labelers.TRUSTED_PATTERNS))
        ),
    )


def find_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return all trusted spans and the candidates the classifier accepts, sorted by `start` and then in `PII_KINDS` order.

    Each span has `start`, `end` (exclusive, in code points), `kind` and a `learned` flag. Spans may overlap, but a
    learned span is dropped if a trusted span of the same kind has the same start and is at least as long.
    """
    weights = F.array(*map(F.lit, classifier.weights))

    def classify_candidate(match: Column, kind: Column) -> Column:
        candidate = kind, match.value, match.before
        features = F.array(
            *labelers.apply_labeling_functions(*candidate).values(),
            *labelers.extract_features(*candidate)
        )
        log_odds = F.aggregate(
            F.zip_with(features, weights, lambda x, w: x * w),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return F.when(log_odds > 0, _make_span(match, kind, learned=True))

    def classify_match(match: Column) -> Column:
        return bind_once(
            labelers.infer_pii_kind(match.value),
            lambda kind: classify_candidate(match, kind),
        )

    def find_all_spans(text: Column) -> Column:
        accepted = F.filter(
            F.transform(
                find_matches(text, labelers.ANY_CANDIDATE_PATTERN), classify_match
            ),
            lambda span: span.isNotNull(),
        )
        return F.sort_array(F.concat(find_trusted_spans(text), accepted))

    def is_non_redundant(span: Column, previous: Column) -> Column:
        return (
            previous.isNull()
            | (span.start != previous.start)
            | (span.kind != previous.kind)
            | (span.end > previous.end)
        )

    return bind_once(
        bind_once(text, find_all_spans),
        lambda spans: F.filter(
            spans, lambda span, i: is_non_redundant(span, F.get(spans, i - 1))
        ),
    )


def _make_span(match: Column, kind: Column, learned: bool) -> Column:
    """Build a span struct. The field order determines how spans sort."""
    return F.struct(
        match.start.alias("start"),
        F.array_position(F.array(*map(F.lit, PII_KINDS)), kind).alias("kind_rank"),
        F.lit(learned).alias("learned"),
        match.end.alias("end"),
        kind.alias("kind"),
    )
