"""Near-duplicate detection with b-bit MinHash.

1. Sketch every text in one pass and deduplicate identical word sequences, keeping the minimum id.
2. Treat texts that share an LSH band key as candidates and compare their packed signatures by popcount.
3. Cluster the likely matches and compute exact Jaccard similarity only within each cluster.
4. Compute the connected components of the verified edges.

Steps 2 and 3 both use `group_links`, which splits large buckets and clusters while preserving connectivity.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm import ragged
from tickwarden.llm.components import connected_components
from tickwarden.llm.group_links import find_spanning_edges
from tickwarden.llm.minhash import MinHash
from tickwarden.llm.tables import (
    prepare_corpus,
    deduplicate_by_key,
    materialize,
    exclude_doc_ids,
)
from tickwarden.llm.tasks import Columns, map_text_batches
from tickwarden.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedBatch
from tickwarden.operators.joins import (
    repartition_if_small,
    lookup_join,
    materialize_with_size,
)

# Approximate cap on shingles per block. A block always has room for a few documents, regardless of their length.
_MAX_SHINGLES_PER_BLOCK = 500_000
_MIN_DOCS_PER_BLOCK = 4
_SKETCHES_SCHEMA = (
    "id long, n_shingles long, digest binary, band_keys array<long>, signature binary"
)


def find_near_duplicate_groups(
    docs: DataFrame, scheme: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as a single
    shingle. The similarity threshold is inclusive. `block_size` is the number of documents that a task compares
    at once, and doesn't affect the result.

    Null or blank texts have no shingles and match nothing. Long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the maximum text. Other columns are ignored. Empty input
    returns no rows.
    """
    texts = prepare_corpus(docs).withColumnRenamed("doc_id", "id")
    sketches = materialize(
        map_text_batches(
            repartition_if_small(texts),
            partial(_compute_sketches, scheme),
            _SKETCHES_SCHEMA,
        )
    )
    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize_with_size(
        digest_groups.filter("copies > 1").drop("copies")
    )
    exact_duplicates = lookup_join(
        non_empty.select("id", "digest"), duplicate_digests, ["digest"], "inner"
    ).filter("id != original")
    exact_duplicates = materialize_with_size(exact_duplicates.drop("digest"))
    unique_sketches = lookup_join(non_empty, exact_duplicates, ["id"], "anti")

    base_weight = F.lit(1 / block_size)
    buckets = unique_sketches.select(
        F.explode("band_keys").alias("group"), "id", base_weight.alias("weight")
    )
    signatures = non_empty.selectExpr("id", "signature AS payload")
    candidate_components = connected_components(
        find_spanning_edges(buckets, signatures, scheme.plausible)
    )

    length_weight = F.least(
        F.col("n_shingles") / _MAX_SHINGLES_PER_BLOCK, F.lit(1 / _MIN_DOCS_PER_BLOCK)
    )
    clusters = (
        candidate_components.union(
            candidate_components.select("component")
            .distinct()
            .select("component", "component")
        )
        .join(non_empty.select("id", "n_shingles"), "id")
        .select(
            F.col("component").alias("group"),
            "id",
            F.greatest(base_weight, length_weight).alias("weight"),
        )
    )
    edges = find_spanning_edges(
        materialize(clusters),
        texts.withColumnRenamed("text", "payload"),
        scheme.confirmed,
    )
    components = connected_components(edges).withColumnRenamed("id", "original")

    documents = lookup_join(
        sketches.select("id", "n_shingles"), exact_duplicates, ["id"]
    )
    documents = lookup_join(
        documents.withColumn("original", F.coalesce("original", "id")),
        components,
        ["original"],
    )
    return documents.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "original").alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_near_duplicate_groups`, preserving all columns."""
    duplicates = find_near_duplicate_groups(docs, scheme).filter(~F.col("kept"))
    return exclude_doc_ids(deduplicate_by_key(docs, "doc_id", "text"), duplicates)


def _compute_sketches(scheme: MinHash, batch: pa.RecordBatch) -> Iterator[Columns]:
    words = TokenizedBatch(batch["text"], WHITESPACE_LOWERCASE_TABLE)
    shingle_counts, band_keys, signatures = scheme.sketch(words)
    digests = [
        hashlib.sha256(words.phrase(start, end)).digest()
        for start, end in pairwise(words.bounds)
    ]
    row_bounds = np.arange(batch.num_rows + 1)
    band_key_lists = pa.ListArray.from_arrays(
        pa.array(row_bounds * scheme.bands, pa.int32()), band_keys.ravel()
    )
    yield batch["id"], shingle_counts, digests, band_key_lists, ragged.to_binary(
        signatures.ravel(), row_bounds * signatures.shape[1]
    )
