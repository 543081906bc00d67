"""Bin-pack tokenized documents into as few fixed-size training sequences as possible.

Only the histogram of chunk lengths is collected to the driver. `configuration_lp` uses it to compute the number of
sequences per bin configuration, and the n-th chunk of each length is then assigned to the n-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.llm import ragged
from tickwarden.llm.configuration_lp import Configuration, plan_bins
from tickwarden.llm.encoding import encoder_for, broadcast_tokenizer
from tickwarden.llm.tables import prepare_corpus
from tickwarden.llm.tasks import Columns, map_text_batches
from tickwarden.operators.joins import repartition_if_small, get_bucket_count
from tickwarden.operators.ordering import before

_SLOT_RUNS_SCHEMA = "length long, runs array<struct<first_rank: long, slots: long, first_sequence: long, each: long, offset: long>>"


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each full text, append `end_id` and split into chunks. Returns `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split: the first chunk holds the remainder, and all others are full.

    A null or empty text yields only `end_id`. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the maximum text. Other columns are ignored. Empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, bounds = encoder_for(tokenizer.value).encode(batch["text"], end_id)
        chunk_bounds = ragged.lengths_to_bounds(-(-np.diff(bounds) // capacity))
        doc_idx = ragged.row_indices(chunk_bounds)
        batch_chunk_idx = np.arange(chunk_bounds[-1])
        remaining_chunks = chunk_bounds[doc_idx + 1] - 1 - batch_chunk_idx
        split_offsets = np.append(0, bounds[doc_idx + 1] - capacity * remaining_chunks)
        chunk_idx = batch_chunk_idx - chunk_bounds[doc_idx]
        start = split_offsets[:-1] - bounds[doc_idx]
        yield batch["doc_id"].take(doc_idx), chunk_idx, start, np.diff(
            split_offsets
        ), ragged.to_binary(ids, split_offsets)

    return map_text_batches(
        repartition_if_small(prepare_corpus(docs)),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `chunk_documents`. Chunks within a sequence are contiguous.

    `chunks` is scanned several times, so materialize it first. Ties in length are broken by `doc_id` and `piece`.
    Existing `sequence_id` and `offset` columns are replaced, and all others pass through. Empty input returns no rows.
    """
    spark = chunks.sparkSession
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces aren't 1 to {capacity} tokens long")
        length_counts[length] = count

    # Safe to broadcast: there is one row per length, so the table size is bounded by the capacity.
    slots = F.broadcast(_build_slot_runs(spark, plan_bins(length_counts)))
    rank, run = F.col("rank"), F.col("run")
    matching_runs = F.filter(
        "runs", lambda r: (rank >= r.first_rank) & (rank < r.first_rank + r.slots)
    )
    assigned = (
        _rank_within_length(chunks, length_counts)
        .join(slots, "length")
        .withColumn("run", F.explode(matching_runs))
    )
    return assigned.withColumn("slot", rank - run.first_rank).selectExpr(
        "row.*",
        "run.first_sequence + slot DIV run.each AS sequence_id",
        "run.offset + slot % run.each * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, the concatenated `ids`, and the `doc_ids` and `offsets` of its chunks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_chunks.doc_id.alias("doc_ids"),
        sorted_chunks.offset.alias("offsets"),
    )


def _rank_within_length(chunks: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Rank the chunks of each length from 0. The window is salted to avoid skew, as half of all chunks may be full."""
    spark = chunks.sparkSession
    salt_counts = (
        length_counts * get_bucket_count(spark) // max(length_counts.sum(), 1) + 1
    )
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(salt_counts)[F.col("length").cast("int")]
    )
    salted = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length", salt.alias("slice")
    )
    # Safe to broadcast: at most one row per length plus `get_bucket_count` rows, regardless of the number of chunks.
    slice_sizes = salted.groupBy("length", "slice").count()
    slice_offset = F.zeroifnull(
        F.sum("count").over(before(Window.partitionBy("length").orderBy("slice")))
    )
    rank_in_slice = (
        F.row_number().over(
            Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    with_offsets = salted.join(
        F.broadcast(slice_sizes.withColumn("earlier", slice_offset)),
        ["length", "slice"],
    )
    return with_offsets.select(
        "row", "length", (F.col("earlier") + rank_in_slice).alias("rank")
    )


def _build_slot_runs(spark: SparkSession, bins: Counter[Configuration]) -> DataFrame:
    """Build the slot runs for each chunk length. A run spans consecutive sequences, with `each` adjacent slots per sequence."""
    runs: dict[int, list[tuple]] = {}
    next_rank, next_sequence_id = Counter(), 0
    for configuration, count in sorted(bins.items(), reverse=True):
        offset = 0
        for length, slots_per_sequence in Counter(configuration).items():
            runs.setdefault(length, []).append(
                (
                    next_rank[length],
                    count * slots_per_sequence,
                    next_sequence_id,
                    slots_per_sequence,
                    offset,
                )
            )
            next_rank[length] += count * slots_per_sequence
            offset += length * slots_per_sequence
        next_sequence_id += count
    columns = {"length": list(runs), "runs": list(runs.values())}
    return spark.createDataFrame(
        pa.table(columns, to_arrow_schema(StructType.fromDDL(_SLOT_RUNS_SCHEMA)))
    )
