"""Exact top-k inner product search with Cauchy-Schwarz pruning.

Vectors are range-partitioned into shards by descending norm, and queries are hash-partitioned into blocks. Each tile
pairs one shard with one block, so neither side is broadcast. Shards are searched in rounds of increasing size, largest
norms first. After each round, a query's k-th best score becomes its threshold, and shards that can't reach it are skipped.

Within a shard, both sides are projected onto the top singular vectors, which capture most of each inner product in a
few dimensions. That partial sum plus the product of the residual norms is an upper bound on the score. Only pairs
whose upper bound meets the threshold are scored, using exact integer arithmetic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.llm.tables import (
    deduplicate_by_key,
    materialize,
    materialize_with_metrics,
)
from tickwarden.llm.tasks import Columns, map_groups, map_partitions
from tickwarden.sources.tables import empty

# Relative tolerance for the floating-point bounds, scaled by the product of the norms. Far exceeds any rounding error.
_SLACK = 1e-6
# Inner products of vectors with norms below this limit can't overflow int64.
_LONGEST = 3e9
_VECTORS_PER_STEP = 512
# Growth factor for the number of shards per round. Each round returns roughly this many times `k` rows per query.
_WAVE_GROWTH = 16
_MATCHES = "query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Null, non-finite and out-of-range components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _LONGEST, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    energy: float = 0.85,
    shard_size: int = 16_384,
    block_size: int = 4096,
) -> DataFrame:
    """Return up to `k` matches per query, ranked by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`. Self-matches (equal ids) are excluded, and ties are broken
    by ascending id. `energy` is the fraction of the vectors' total squared norm retained by the projection. It,
    `shard_size` and `block_size` only affect performance; one shard and one block must fit in a task's memory.

    Vectors that are null, contain a null, or could overflow a score are skipped. Shorter vectors are zero-padded.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest vector. Other columns
    are ignored. The result is empty if either input is empty.
    """
    queries, query_metrics = materialize_with_metrics(
        _prepare_vectors(queries), count=F.count("*")
    )
    vectors, vector_metrics = materialize_with_metrics(
        _prepare_vectors(vectors), count=F.count("*"), width=F.max(F.size("vector"))
    )
    top_k = _select_top_k(empty(vectors.sparkSession, StructType.fromDDL(_MATCHES)), k)
    if not query_metrics["count"] or not vector_metrics["count"]:
        return top_k

    search = partial(
        _search_tile,
        _top_singular_vectors(vectors, max(vector_metrics["width"], 1), energy),
        k,
    )
    partitioned = vectors.repartitionByRange(
        -(-vector_metrics["count"] // shard_size), F.desc("norm"), "vec_id"
    )
    vectors = materialize(partitioned.withColumn("shard", F.spark_partition_id()))
    # Collects only one row per partition, like Spark's own range boundaries.
    pending_shards = sorted(vectors.groupBy("shard").agg(F.max("norm")).collect())
    num_blocks = -(-query_metrics["count"] // block_size)
    round_size = 1
    while pending_shards:
        round_shards = pending_shards[:round_size]
        pending_shards = pending_shards[round_size:]
        round_size = round_size * _WAVE_GROWTH
        routed_queries = _route_queries_to_shards(
            queries, top_k, round_shards, k
        ).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)))
        candidates = vectors.filter(
            F.col("shard").between(round_shards[0].shard, round_shards[-1].shard)
        )
        candidates = candidates.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        matches = map_groups(
            routed_queries.unionByName(candidates, allowMissingColumns=True),
            ["shard", "block"],
            search,
            _MATCHES,
        )
        top_k = materialize(_select_top_k(top_k.drop("rank").union(matches), k))
    return top_k


def _route_queries_to_shards(
    queries: DataFrame, top_k: DataFrame, round_shards: list[Row], k: int
) -> DataFrame:
    """Add each query's score threshold (`floor`) and emit one row per `shard` whose maximum norm could reach it."""
    thresholds = top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS floor"
    )
    shard_ids, max_norms = (F.lit(np.array(column)) for column in zip(*round_shards))
    shards = F.arrays_zip(shard_ids.alias("number"), max_norms.alias("longest"))
    candidate_shards = F.filter(
        shards,
        lambda shard: shard.longest * F.col("norm") * (1 + _SLACK) >= F.col("floor"),
    )
    with_thresholds = queries.join(thresholds, "vec_id", "left").fillna(
        {"floor": -np.inf}
    )
    return with_thresholds.withColumn("shard", F.explode(candidate_shards.number))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        deduplicate_by_key(typed, "vec_id", "vector")
        .withColumn("norm", norm)
        .filter(F.col("norm") < _LONGEST)
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _top_singular_vectors(vectors: DataFrame, width: int, energy: float) -> np.ndarray:
    """Compute the top right singular vectors from the Gram matrix, summed across all partitions."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"], width).astype(float)
            partial_gram += matrix.T @ matrix
        yield np.flatnonzero(partial_gram), partial_gram[partial_gram != 0]

    cells = map_partitions(
        vectors.select("vector"), compute_partial_gram, "cell long, value double"
    )
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    directions, eigenvalues, _ = np.linalg.svd(
        gram.reshape(width, width), hermitian=True
    )
    return directions[
        :, : np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum()) + 1
    ]


def _search_tile(directions: np.ndarray, k: int, tile: pa.RecordBatch) -> Columns:
    """Return one shard's top `k` matches for each query in a block, excluding scores below the query's threshold."""
    tile = tile.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    ids = tile["vec_id"].to_numpy()
    norms = tile["norm"].to_numpy()
    exact = _to_padded_matrix(tile["vector"], len(directions))
    projections = exact @ directions
    residuals = np.sqrt(
        np.maximum(norms**2 * (1 + _SLACK) - (projections**2).sum(axis=1), 0)
    )
    thresholds = tile["floor"].to_numpy(zero_copy_only=False, writable=True)
    queries = np.flatnonzero(~np.isnan(thresholds))
    candidates = np.flatnonzero(np.isnan(thresholds))

    top_k = np.zeros((3, 0), np.int64)
    for start in range(0, len(candidates), _VECTORS_PER_STEP):
        chunk = candidates[start : start + _VECTORS_PER_STEP]
        queries = queries[
            norms[queries] * norms[chunk[0]] * (1 + _SLACK) >= thresholds[queries]
        ]
        if not len(queries):
            break
        partial_sums = projections[queries] @ projections[chunk].T
        error_bounds = np.outer(residuals[queries], residuals[chunk])
        not_self_match = ids[queries, None] != ids[chunk]
        if start == 0 and len(chunk) >= k:
            kth_lower_bounds = np.partition(
                np.where(not_self_match, partial_sums - error_bounds, -np.inf), -k
            )[:, -k]
            thresholds[queries] = np.maximum(thresholds[queries], kth_lower_bounds)
        rows, columns = np.nonzero(
            (partial_sums + error_bounds >= thresholds[queries, None]) & not_self_match
        )
        scored = np.stack(
            [
                queries[rows],
                ids[chunk[columns]],
                _scores(exact, queries[rows], chunk[columns]),
            ]
        )
        top_k = np.concatenate(
            [top_k, scored[:, scored[2] >= thresholds[scored[0]]]], axis=1
        )
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
    return ids[top_k[0]], top_k[1], top_k[2]


def _scores(exact: np.ndarray, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute integer inner products of row pairs, in chunks to bound memory when many ties prevent pruning."""
    num_chunks = len(ones) // len(exact) + 1
    pairs = zip(np.array_split(ones, num_chunks), np.array_split(others, num_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", exact[left], exact[right]) for left, right in pairs]
    )


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width`. Truncated components would only multiply zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
