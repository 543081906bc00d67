"""Exact substring deduplication using a compacted De Bruijn graph.

Every window of `k` words is an edge, from the node of its first `k - 1` words to the node of its last `k - 1`. A
document is a walk in this graph, and a duplicate passage is a path that an earlier walk has already traversed.

1. `find_repeated_edges` pairs each repeated edge with the location of an earlier occurrence, called its source.
2. `compact_paths` joins edges at their shared nodes into paths that continue until a walk diverges from its source.
   Other walks merging or branching don't split a path: in a large near-duplicate cluster, that happens at every node.
3. `verify_spans` compares each path's words at both locations, so hash collisions can't affect the result.

No step collects all documents that share a passage: each batch emits only its first occurrence of an edge for
cross-batch matching.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.llm import ragged
from tickwarden.llm.tables import prepare_corpus, materialize
from tickwarden.llm.tasks import (
    BATCH_BYTES,
    Columns,
    split_by_weight,
    map_groups,
    map_text_batches,
)
from tickwarden.llm.words import WHITESPACE_TABLE, TokenizedBatch, mix64, rolling_hashes
from tickwarden.operators.joins import repartition_if_small, get_bucket_count

# Input text per hash bucket. All edges in a bucket are matched in memory by a single task.
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
# Caps the lookup requests per row, even when many paths share the same source document.
_REQUESTS_PER_ROW = 2**16
_EDGES_SCHEMA = "doc_id long, position int, source_id long, source_position int"
# Consecutive edges follow the same source passage as long as these columns are equal.
_WALK_KEYS = ["doc_id", "source_id", "shift"]


def remove_duplicate_substrings(
    docs: DataFrame, k: int = 20, hash_bits: int = 40
) -> DataFrame:
    """Remove every word covered by a `k`-word window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by `doc_id`,
    then by start position. Windows are evaluated against the input, so the first occurrence of a passage is always
    kept. Returns `doc_id`, `n_words`, `n_removed` and `text`; each word is removed with its trailing whitespace.
    `hash_bits` (1 to 64) trades shuffle size against hash collisions and does not affect the result.

    Null text is treated as empty, texts shorter than `k` words are unchanged, and long texts are not truncated. Rows
    with a null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored. Empty input
    returns no rows.
    """
    corpus = prepare_corpus(docs)
    paths = materialize(
        compact_paths(materialize(find_repeated_edges(corpus, k, hash_bits)), k)
    )
    spans = verify_spans(corpus, paths, k).groupBy("doc_id")
    with_spans = corpus.join(
        spans.agg(F.collect_list(F.struct("start", "length")).alias("spans")),
        "doc_id",
        "left",
    )
    return map_text_batches(
        with_spans,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


def find_repeated_edges(corpus: DataFrame, k: int, hash_bits: int) -> DataFrame:
    """Return each window whose hash also occurs earlier, as `doc_id`, `position`, `source_id`, `source_position`.

    One Spark row per window would shuffle several times the corpus size. Instead, each batch packs its windows into
    compressed blocks by hash bucket, at about seven bytes per window. Duplicates resolved within a batch are shuffled
    the same way, so each bucket is self-contained even if a retried task uses different batch boundaries.
    """
    text_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET + 1, get_bucket_count(corpus.sparkSession)
    )

    def bucket_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch = batch.sort_by("doc_id")
        words = TokenizedBatch(batch["text"], WHITESPACE_TABLE)
        starts = words.window_starts(k)
        if not len(starts):
            return
        hashes = rolling_hashes(words.hashes(), k)[starts]
        row_idx = ragged.row_indices(words.bounds)[starts]
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        positions = starts - words.bounds[row_idx]

        dup_idx, src_idx = _find_batch_duplicates(hashes, starts, words.codes, k)
        first_idx = np.delete(np.arange(len(starts)), dup_idx)
        bucket_ids = (mix64(hashes) % n_buckets).astype(np.min_scalar_type(n_buckets))
        keys = (hashes[first_idx] >> (64 - hash_bits)).view(np.int64)
        yield _pack_buckets(
            bucket_ids[first_idx], False, doc_ids[first_idx], positions[first_idx], keys
        )
        yield _pack_buckets(
            bucket_ids[dup_idx],
            True,
            doc_ids[dup_idx],
            positions[dup_idx],
            doc_ids[src_idx],
            positions[src_idx],
        )

    parcels = map_text_batches(
        repartition_if_small(corpus),
        bucket_windows,
        "bucket long, settled boolean, size long, content binary",
    )
    return map_groups(parcels, ["bucket"], _match_bucket, _EDGES_SCHEMA)


def compact_paths(edges: DataFrame, k: int) -> DataFrame:
    """Merge repeated edges into maximal non-branching paths: `doc_id`, `start`, `length`, `source_id`, `source_start`.

    The edge at position `p` leaves node `p` of its walk and enters node `p + 1`. A node with both an incoming and an
    outgoing edge from the same source is internal to a path and is filtered out after the join. The remaining nodes
    are path endpoints, alternating between start and end.
    """
    keyed_edges = edges.withColumn(
        "shift", F.col("source_position") - F.col("position")
    )
    outgoing = keyed_edges.select(
        *_WALK_KEYS, F.col("position").alias("node"), F.lit(True).alias("leaves")
    )
    incoming = keyed_edges.select(
        *_WALK_KEYS, (F.col("position") + 1).alias("node"), F.lit(True).alias("enters")
    )
    endpoints = outgoing.join(incoming, [*_WALK_KEYS, "node"], "full").filter(
        "leaves IS NULL OR enters IS NULL"
    )
    last_node = F.lead("node").over(Window.partitionBy(*_WALK_KEYS).orderBy("node"))
    return (
        endpoints.withColumn("length", last_node - F.col("node") + k - 1)
        .filter("leaves")
        .selectExpr(
            "doc_id",
            "node AS start",
            "length",
            "source_id",
            "node + shift AS source_start",
        )
    )


def verify_spans(corpus: DataFrame, paths: DataFrame, k: int) -> DataFrame:
    """Return confirmed duplicate spans as `doc_id`, `start`, `length`, measured in words. Spans may overlap.

    A path whose words differ from its source's contains a hash collision and is checked window by window. A window
    that differs from its source may still duplicate another window that collided with the same source.
    """
    with_words = _with_path_words(corpus, paths)
    is_mismatch = F.col("words") != F.col("source_words")
    mismatch_cols = [
        F.when(is_mismatch, F.split(name, " ")).alias(name)
        for name in ("words", "source_words")
    ]
    checked_paths = materialize(
        with_words.select("doc_id", "start", "length", *mismatch_cols)
    )

    windows = (
        checked_paths.filter(F.col("words").isNotNull())
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("length") - k)))
        .select(
            F.struct("doc_id", (F.col("start") + F.col("step")).alias("start")).alias(
                "place"
            ),
            *(
                F.slice(name, F.col("step") + 1, k).alias(name)
                for name in ("words", "source_words")
            ),
        )
    )
    collisions = windows.filter(is_mismatch).withColumn(
        "first", F.min("place").over(Window.partitionBy("words"))
    )
    duplicate_windows = (
        windows.filter(~is_mismatch)
        .select("place.*")
        .union(collisions.filter("place > first").select("place.*"))
    )
    matched_paths = checked_paths.filter(F.col("words").isNull()).select(
        "doc_id", "start", "length"
    )
    return matched_paths.union(duplicate_windows.withColumn("length", F.lit(k)))


def _with_path_words(corpus: DataFrame, paths: DataFrame) -> DataFrame:
    """Look up each path's text at its own location (`words`) and at its source location (`source_words`)."""
    lookups = paths.selectExpr(
        "stack(2, doc_id, start, false, source_id, source_start, true) AS (holder, first, is_source)",
        "doc_id",
        "start",
        "length",
    )
    fields = ["doc_id", "start", "length", "is_source", "first"]
    requests = (
        lookups.withColumn(
            "part", F.expr(f"monotonically_increasing_id() DIV {_REQUESTS_PER_ROW}")
        )
        .groupBy("holder", "part")
        .agg(F.collect_list(F.struct(*fields)).alias("requests"))
    )

    def extract_phrases(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedBatch(batch["text"], WHITESPACE_TABLE)
        row_idx, doc_id, start, length, is_source, first_word = ragged.from_records(
            batch["requests"], *fields
        )
        first_word = words.bounds[row_idx] + first_word
        for chunk in split_by_weight(
            words.ends[first_word + length - 1] - words.starts[first_word], BATCH_BYTES
        ):
            phrases = list(
                map(words.phrase, first_word[chunk], first_word[chunk] + length[chunk])
            )
            yield doc_id[chunk], start[chunk], length[chunk], is_source[chunk], phrases

    with_requests = (
        corpus.withColumnRenamed("doc_id", "holder")
        .join(requests, "holder")
        .select("text", "requests")
    )
    path_phrases = map_text_batches(
        with_requests,
        extract_phrases,
        "doc_id long, start int, length int, is_source boolean, phrase string",
    )
    return path_phrases.groupBy("doc_id", "start", "length").agg(
        F.max(F.when(~F.col("is_source"), F.col("phrase"))).alias("words"),
        F.max(F.when(F.col("is_source"), F.col("phrase"))).alias("source_words"),
    )


def _find_batch_duplicates(
    hashes: np.ndarray, starts: np.ndarray, codes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of exact duplicate windows in a batch and of each one's nearest earlier occurrence.

    Using the nearest occurrence as the source makes periodic text one long path instead of one path per repetition.
    """
    candidate_idx, is_first = _find_duplicate_keys(hashes, starts)
    dup_idx, src_idx = _sort_edges(
        candidate_idx[~is_first], np.roll(candidate_idx, 1)[~is_first]
    )
    dup_starts = starts[dup_idx]
    src_starts = starts[src_idx]
    is_match = np.all(
        [
            codes[dup_starts + offset] == codes[src_starts + offset]
            for offset in range(k)
        ],
        axis=0,
    )
    return dup_idx[is_match], src_idx[is_match]


def _pack_buckets(
    bucket_ids: np.ndarray, is_resolved: bool, *columns: np.ndarray
) -> Columns:
    order = np.argsort(bucket_ids, kind="stable")
    buckets, sizes = np.unique(bucket_ids, return_counts=True)
    groups = (
        order[start:end] for start, end in pairwise(ragged.lengths_to_bounds(sizes))
    )
    return (
        buckets,
        [is_resolved] * len(buckets),
        sizes,
        [_compress_columns(*(column[group] for column in columns)) for group in groups],
    )


def _match_bucket(parcels: pa.RecordBatch) -> Columns:
    """Return the repeated edges in one bucket, combining within-batch and cross-batch matches."""
    resolved = [np.zeros((4, 0), np.int64)]
    unresolved = [np.zeros((3, 0), np.int64)]
    for block in parcels.to_pylist():
        target = resolved if block["settled"] else unresolved
        target.append(
            _decompress_columns(block["content"], len(target[0]), block["size"])
        )
    doc_ids, positions, keys = np.concatenate(unresolved, axis=1)
    candidate_idx, is_first = _find_duplicate_keys(keys, doc_ids, positions)
    dup_idx, src_idx = _sort_edges(
        candidate_idx[~is_first],
        candidate_idx[is_first][np.cumsum(is_first)[~is_first] - 1],
    )
    cross_batch_edges = np.stack(
        [doc_ids[dup_idx], positions[dup_idx], doc_ids[src_idx], positions[src_idx]]
    )
    return list(np.concatenate([*resolved, cross_batch_edges], axis=1))


def _find_duplicate_keys(
    keys: np.ndarray, *order_by: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of non-unique keys, sorted by key and `order_by`, and a mask of each key's first entry."""
    order = np.argsort(keys)
    equals_previous = np.append(False, np.diff(keys[order]) == 0)[: len(keys)]
    is_duplicate = equals_previous | np.roll(equals_previous, -1)
    indices = order[is_duplicate]
    return (
        indices[
            np.lexsort([column[indices] for column in (*reversed(order_by), keys)])
        ],
        ~equals_previous[is_duplicate],
    )


def _sort_edges(
    dup_idx: np.ndarray, src_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort edges into document order, which compresses well."""
    order = np.argsort(dup_idx)
    return dup_idx[order], src_idx[order]


def _compress_columns(doc_ids: np.ndarray, *other_columns: np.ndarray) -> bytes:
    """Compress integer columns as byte planes, so unused high bytes take almost no space."""
    table = np.stack([np.diff(doc_ids, prepend=0), *other_columns], axis=1, dtype="<i8")
    return pa.compress(table.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _decompress_columns(content: bytes, n_cols: int, n_rows: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(content, 8 * n_cols * n_rows, "zstd"), np.uint8
    ).reshape(8 * n_cols, n_rows)
    table = planes.T.copy().view("<i8").T
    np.cumsum(table[0], out=table[0])
    return table


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = TokenizedBatch(batch["text"], WHITESPACE_TABLE)
    row_idx, start, length = ragged.from_records(batch["spans"], "start", "length")
    first_word = words.bounds[row_idx] + start
    is_removed = ragged.coverage_mask(len(words), first_word, first_word + length)

    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[words.text_bounds[1:] - 1] = False
    run_starts, run_ends = ragged.find_runs(is_removed, words.bounds)
    next_word_starts = np.append(words.starts, len(words.raw))[run_ends]
    for low, high in zip(
        words.starts[run_starts],
        np.minimum(next_word_starts, words.text_bounds[words.text_of(run_starts) + 1]),
    ):
        keep_mask[low:high] = False
    sizes = [
        np.count_nonzero(keep_mask[low:high])
        for low, high in pairwise(words.text_bounds)
    ]
    text = ragged.to_binary(words.raw[keep_mask], ragged.lengths_to_bounds(sizes))
    yield batch["doc_id"], words.counts, ragged.row_sums(is_removed, words.bounds), text
