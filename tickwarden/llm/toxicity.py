"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on word-level tags, which `tag_words` derives from document-level labels.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm import ragged
from tickwarden.llm.crf import Tagger, fit_tagger, word_features
from tickwarden.llm.tables import materialize, text_or_empty, exclude_doc_ids
from tickwarden.llm.tasks import Columns, map_partitions, map_text_batches
from tickwarden.llm.words import (
    ALPHANUMERIC_LOWERCASE_TABLE,
    TokenizedBatch,
    rolling_hashes,
)
from tickwarden.operators.joins import repartition_if_small

# Score only the most toxic words, so that small probabilities don't accumulate over a long clean text.
_NUM_TOP_WORDS = 3
# Minimum fraction of a word's occurrences that must be in toxic texts for it to be tagged.
_MIN_PURITY = 0.9
# Fraction of the training sample allocated to each label.
_CLASS_FRACTIONS = {1: 1 / 3, 0: 2 / 3}
_SCORES_SCHEMA = "doc_id long, score double, spans array<struct<start: long, end: long, probability: double>>"
_TAGGER_SCHEMA = "features binary, weights binary, bias double, cohesion double"
_EXAMPLES_SCHEMA = pa.schema(
    {"draw": pa.int64(), "text": pa.string(), "toxic": pa.bool_()}
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    sample_bytes: int = 10 * 2**20,
) -> Tagger:
    """Fit a tagger on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training uses a deterministic stratified sample of distinct, untruncated texts, capped at `sample_rows` rows and
    `sample_bytes` bytes. One third is toxic if enough examples exist. Text is the only model input. Null labels are
    ignored, conflicting labels resolve to toxic, and duplicate ids are resolved by keeping the greatest text. With no
    toxic examples, the tagger flags nothing.

    Fitting needs about 20x `sample_bytes` of memory, so it runs on an executor and only the weights are collected.
    """
    examples = _sample_training_data(
        docs, labels, sample_rows, sample_bytes
    ).repartition(1)
    # Spark may not launch a task for an empty sample, so fall back to fitting on the driver.
    [(features, weights, bias, cohesion)] = map_partitions(
        examples, _fit_partition, _TAGGER_SCHEMA
    ).collect() or [_fit_from_batches([])]
    return Tagger(
        np.frombuffer(features, np.uint64), np.frombuffer(weights), bias, cohesion
    )


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` in [0, 1], and `spans` of words with a marginal of at least 0.5.

    The score is the probability that any of the three words with the highest marginals is toxic. Each span has code
    point offsets and its maximum marginal. Null or empty texts score 0, and long texts are not truncated. Rows are scored
    independently, including duplicates and null ids. Other columns are ignored. Empty input gives an empty result.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedBatch(batch["text"], ALPHANUMERIC_LOWERCASE_TABLE)
        marginals = broadcast_tagger.value.marginals(words)
        scores = [
            1 - np.prod(1 - np.sort(doc_marginals)[-_NUM_TOP_WORDS:])
            for doc_marginals in np.split(marginals, words.bounds[1:-1])
        ]
        run_starts, run_ends = ragged.find_runs(marginals >= 0.5, words.bounds)
        char_starts, char_ends = words.characters(run_starts, run_ends)
        max_marginals = np.maximum.reduceat(marginals, run_starts)
        spans = ragged.to_records(
            np.searchsorted(run_starts, words.bounds),
            start=char_starts,
            end=char_ends,
            probability=max_marginals,
        )
        yield batch["doc_id"], scores, spans

    return map_text_batches(
        repartition_if_small(docs.select("doc_id", text_or_empty().alias("text"))),
        score_batch,
        _SCORES_SCHEMA,
    )


def drop_toxic(docs: DataFrame, tagger: Tagger, threshold: float = 0.5) -> DataFrame:
    """Drop all rows for any `doc_id` (including null) with a text scoring at least `threshold`. Keep all columns."""
    return exclude_doc_ids(
        docs, score_toxicity(docs, tagger).filter(F.col("score") >= threshold)
    )


def tag_words(words: TokenizedBatch, is_toxic: np.ndarray) -> np.ndarray:
    """Tag the words in toxic texts that are significantly associated with the toxic label.

    Occurrences are deduplicated by their neighbouring words, so a copied or repeated sentence counts once.
    """
    in_toxic = np.repeat(is_toxic, words.counts)
    if in_toxic.all() or not in_toxic.any():
        return np.zeros(len(words), bool)
    hashes, code_to_term_id = np.unique(word_features(words)[0], return_inverse=True)
    # Arrow's memory pool retains freed hash tables. Release that memory so NumPy can use it.
    pa.default_memory_pool().release_unused()
    term_ids = code_to_term_id.astype(np.int32)[words.codes]

    def count_distinct_by_term(values: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return np.bincount(
            terms[np.unique(values, return_index=True)[1]], minlength=len(hashes)
        )

    def count_contexts(doc_mask: np.ndarray) -> np.ndarray:
        terms = term_ids[np.repeat(doc_mask, words.counts)]
        bounds = ragged.lengths_to_bounds(words.counts[doc_mask])
        contexts = rolling_hashes(np.insert(hashes[terms], bounds, 0), 3)
        return count_distinct_by_term(
            contexts[np.arange(len(terms)) + ragged.row_indices(bounds)], terms
        )

    toxic_counts = count_contexts(is_toxic)
    clean_counts = count_contexts(~is_toxic)
    total_counts = toxic_counts + clean_counts
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) * total_counts.sum() / (total_counts * n.sum()))
        for n in (toxic_counts, clean_counts)
    )
    frequency_rank = len(total_counts) - np.searchsorted(
        np.sort(total_counts), total_counts
    )
    doc_indices = ragged.row_indices(ragged.lengths_to_bounds(words.counts[is_toxic]))
    in_multiple_docs = (
        count_distinct_by_term(
            doc_indices * len(hashes) + term_ids[in_toxic], term_ids[in_toxic]
        )
        > 1
    )
    return (
        in_toxic
        & (
            (toxic_counts >= _MIN_PURITY * total_counts)
            & (log_likelihood_ratio > np.log(frequency_rank))
            & in_multiple_docs
        )[term_ids]
    )


def _fit_from_batches(batches: Iterable[pa.RecordBatch]) -> Tagger:
    examples = pa.Table.from_batches(
        (batch.cast(_EXAMPLES_SCHEMA) for batch in batches), _EXAMPLES_SCHEMA
    ).sort_by("draw")
    words = TokenizedBatch(
        examples["text"].combine_chunks(), ALPHANUMERIC_LOWERCASE_TABLE
    )
    is_toxic = examples["toxic"].to_numpy()
    del examples
    words.keep_only_codes()
    return fit_tagger(words, tag_words(words, is_toxic))


def _fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    tagger = _fit_from_batches(batches)
    yield [tagger.features.tobytes()], [tagger.weights.tobytes()], [tagger.bias], [
        tagger.cohesion
    ]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    valid_labels = (
        labels.filter(F.col("toxic").isin(list(_CLASS_FRACTIONS)))
        .select("doc_id", "toxic")
        .distinct()
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    class_counts, sample_key = dict(
        matched_labels.groupBy("toxic").count().collect()
    ), F.xxhash64("doc_id")

    def sample_class(label: int) -> DataFrame:
        target_rows = int(max_rows * _CLASS_FRACTIONS[label])
        # Downsample to about twice the target first, so the limit gathers few rows regardless of the task count.
        is_candidate = (
            F.pmod(sample_key, F.lit(class_counts.get(label, 1))) < 2 * target_rows
        )
        return (
            matched_labels.filter((F.col("toxic") == label) & is_candidate)
            .orderBy(sample_key)
            .limit(target_rows)
        )

    sampled_ids = F.broadcast(sample_class(1).union(sample_class(0)))
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_ids, "doc_id"
    )
    sampled_docs = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    texts = materialize(
        sampled_docs.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text"))
    )

    remaining_bytes = {
        label: max_bytes * fraction for label, fraction in _CLASS_FRACTIONS.items()
    }
    selected_keys = []
    for sample_key, label, num_bytes in sorted(
        texts.select("draw", "toxic", F.octet_length("text")).collect()
    ):
        if num_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= num_bytes
            selected_keys.append(sample_key)
    selected_keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    return texts.join(F.broadcast(selected_keys_df), "draw").select(
        "draw", "text", (F.col("toxic") == 1).alias("toxic")
    )
