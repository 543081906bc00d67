"""Detect benchmark contamination in training texts with an FM-index.

Each task splits its documents into shards of a few megabytes and indexes each shard's words. Benchmark n-grams are
found by backward search, their occurrences are located, and overlapping matches are merged into removal spans.
Texts are never shuffled, so a passage shared by many documents causes no skew.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm import ragged
from tickwarden.llm.fm_index import FMIndex
from tickwarden.llm.spans import replace
from tickwarden.llm.tables import (
    prepare_corpus,
    materialize,
    text_or_empty,
    exclude_doc_ids,
)
from tickwarden.llm.tasks import Columns, map_partitions, map_text_batches
from tickwarden.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, TokenizedBatch
from tickwarden.operators.joins import repartition_if_small

# Reserved index symbols: 0 is the terminator, 1 separates documents, and 2 is any word not in the shard.
_BETWEEN, _ABSENT, _FIRST_WORD = 1, 2, 3
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_MATCHES_SCHEMA = (
    "doc_id long, n_words long, item_ids array<string>, "
    "spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


class NgramIndex(NamedTuple):
    """The distinct n-grams of a benchmark block, as slices of `codes`, and the items that contain each."""

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    holder_bounds: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    limit: Fraction = Fraction(1, 20),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find the words in `docs` (`doc_id`, `text`) covered by an n-gram of a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. An n-gram is `window`
    consecutive words of an item, or all words of a shorter item. Returns one row per document with `doc_id`,
    `n_words`, `item_ids` (sorted strings), `spans` (merged matches, as word and code point offsets), `n_hit` and
    `contaminated`, which is true if some words match and the matched fraction is at least `limit`.

    The benchmark is sized, then broadcast in blocks of about `block_bytes`; each block costs one pass over `docs`.

    In both inputs, null or empty texts have no words and long texts are not truncated. Items with a null id match
    but aren't listed, and duplicate item ids are listed once. Documents with a null id are dropped, and the rest
    are deduplicated by id, keeping the greatest text. Other columns are ignored. An empty benchmark matches
    nothing, and an empty `docs` produces no rows.
    """
    texts = repartition_if_small(prepare_corpus(docs))
    block_matches = [
        map_text_batches(texts, partial(_search_shard, block), _MATCHES_SCHEMA)
        for block in _broadcast_benchmark_blocks(benchmark, window, block_bytes)
    ]
    matches = (
        block_matches[0]
        if len(block_matches) == 1
        else _merge_block_matches(reduce(DataFrame.union, block_matches))
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    meets_threshold = (
        F.col("n_hit") * limit.denominator >= F.col("n_words") * limit.numerator
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    with_counts = matches.withColumns({"item_ids": item_ids, "n_hit": n_hit})
    return with_counts.withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_threshold
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: Any
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, keeping all columns and any rows with a null id."""
    return exclude_doc_ids(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: Any
) -> DataFrame:
    """Return `doc_id` and `text` for every document checked by `find_contamination`, with matched spans removed."""
    matches = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    deletions = F.transform(
        "spans", lambda span: span.withField("replacement", F.lit(""))
    )
    joined = prepare_corpus(docs).join(
        materialize(matches.select("doc_id", deletions.alias("cuts"))), "doc_id", "left"
    )
    return joined.select("doc_id", replace(F.col("text"), F.col("cuts")).alias("text"))


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            _build_ngram_index(block_items, window)
        )


def _build_ngram_index(items: pa.Table, window: int) -> NgramIndex:
    words = TokenizedBatch(items["text"].combine_chunks(), ALPHANUMERIC_LOWERCASE_TABLE)
    widths = np.minimum(words.counts, window)
    starts = ragged.concat_ranges(
        words.bounds[:-1], np.where(widths > 0, words.counts - widths + 1, 0)
    )
    item_indices = words.text_of(starts)
    lengths = widths[item_indices]
    # Assign ids to distinct n-grams by refining their equivalence classes one word at a time.
    ngram_ids = lengths
    for step in range(window):
        codes = words.codes[starts + np.minimum(step, lengths - 1)]
        _, first_indices, ngram_ids = np.unique(
            ngram_ids * len(words.vocabulary) + codes,
            return_index=True,
            return_inverse=True,
        )
    bounds, postings = _distinct_by_row(ngram_ids, item_indices, len(first_indices))
    ends = (starts + lengths)[first_indices]
    item_ids = items["item_id"].combine_chunks()
    return NgramIndex(
        words.vocabulary,
        words.codes,
        ends,
        lengths[first_indices],
        bounds,
        postings,
        item_ids,
    )


def _search_shard(block: Broadcast, shard: pa.RecordBatch) -> Iterator[Columns]:
    ngrams: NgramIndex = block.value
    words = TokenizedBatch(shard["text"], ALPHANUMERIC_LOWERCASE_TABLE)
    text = np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _BETWEEN)
    index = FMIndex(text, len(words.vocabulary) + _FIRST_WORD)

    shard_codes = pc.index_in(ngrams.vocabulary, words.vocabulary)
    symbols = (
        pc.add(shard_codes, _FIRST_WORD).fill_null(_ABSENT).to_numpy()[ngrams.codes]
    )
    first_rows, counts = index.search(symbols, ngrams.ends, ngrams.lengths)
    positions = index.locate(ragged.concat_ranges(first_rows, counts))
    ngram_ids = np.repeat(np.arange(len(counts)), counts)
    doc_indices = np.searchsorted(np.flatnonzero(text == _BETWEEN), positions)
    starts = positions - doc_indices

    span_starts, span_ends = ragged.find_runs(
        ragged.coverage_mask(len(words), starts, starts + ngrams.lengths[ngram_ids]),
        words.bounds,
    )
    doc_starts = words.bounds[words.text_of(span_starts)]
    fields = dict(
        zip(
            _SPAN_FIELDS,
            (
                span_starts - doc_starts,
                span_ends - doc_starts,
                *words.characters(span_starts, span_ends),
            ),
        )
    )
    spans = ragged.to_records(np.searchsorted(span_starts, words.bounds), **fields)
    yield shard["doc_id"], words.counts, _items_by_document(
        ngrams, doc_indices, ngram_ids, shard.num_rows
    ), spans


def _items_by_document(
    ngrams: NgramIndex, doc_indices: np.ndarray, ngram_ids: np.ndarray, n_docs: int
) -> pa.Array:
    bounds, ngram_ids = _distinct_by_row(doc_indices, ngram_ids, n_docs)
    counts = np.diff(ngrams.holder_bounds)[ngram_ids]
    item_indices = ngrams.holders[
        ragged.concat_ranges(ngrams.holder_bounds[ngram_ids], counts)
    ]
    bounds, item_indices = _distinct_by_row(
        np.repeat(ragged.row_indices(bounds), counts), item_indices, n_docs
    )
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), ngrams.item_ids.take(item_indices)
    )


def _distinct_by_row(
    rows: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row, value) pairs and return them as the bounds and values of a ragged array."""
    base = values.max(initial=0) + 1
    rows, values = np.divmod(np.unique(rows * base + values), base)
    return np.searchsorted(rows, np.arange(row_count + 1)), values


def _merge_block_matches(matches: DataFrame) -> DataFrame:
    """Merge the matches from all benchmark blocks into one row per document."""
    grouped = matches.groupBy("doc_id", "n_words").agg(
        F.flatten(F.collect_list("item_ids")).alias("item_ids"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns[:3], [
                _merge_spans(spans) for spans in batch["spans"].to_pylist()
            ]

    return map_partitions(grouped, merge_partition, _MATCHES_SCHEMA)


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if not merged or span["first_word"] > merged[-1]["end_word"]:
            merged.append(span)
        elif span["end_word"] > merged[-1]["end_word"]:
            merged[-1] |= {"end_word": span["end_word"], "end": span["end"]}
    return merged
