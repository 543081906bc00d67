"""Find edges between members of a group without materializing all pairs or sending a whole group to one task.

Each task builds the adjacency matrix of a size-bounded block and emits only a spanning forest. Larger groups are
hash-partitioned into several blocks, and a few *anchors* are replicated to all of them. Members connected to the
anchors' main component are thereby connected across blocks, so a huge group of near-duplicates takes linear work.
The remaining members are flagged `stray` and compared with every block of their group in a second pass, which
preserves connectivity.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.components import label_components
from tickwarden.llm.tables import materialize, materialize_with_metrics
from tickwarden.llm.tasks import Columns, map_groups
from tickwarden.operators.joins import lookup_join, materialize_with_size

# Maps member payloads to a symmetric boolean adjacency matrix whose diagonal is true.
Comparison = Callable[[pa.Array], np.ndarray]

_NUM_ANCHORS = 8
_BLOCK_LINKS_SCHEMA = "group long, blocks long, block long, weight double, id long, other long, stray boolean, payload binary"


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, linked: Comparison
) -> DataFrame:
    """Return edges (`id`, `other`) with the same connected components as all linked pairs that share a group.

    `members` has `group`, `id` and `weight`, the fraction of a block that the member occupies. `payloads` has one
    row per `id`, with the `payload` that `linked` compares.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight")).alias("blocks"),
        F.min("id").alias("first"),
    )
    is_sampled = (F.col("id") == F.col("first")) | (
        F.pmod(F.xxhash64("id", F.lit("anchor")), "size") < _NUM_ANCHORS
    )
    primary_block = F.pmod(F.xxhash64("id"), "blocks")
    block_members = (
        lookup_join(
            members,
            materialize_with_size(group_stats.filter("size > 1")),
            ["group"],
            "inner",
        )
        .select(
            "group",
            "blocks",
            "weight",
            "id",
            (is_sampled & (F.col("blocks") > 1)).alias("anchor"),
        )
        .join(payloads, "id")
        .withColumn(
            "block",
            F.explode(
                F.when(F.col("anchor"), _index_range("blocks")).otherwise(
                    F.array(primary_block)
                )
            ),
        )
    )
    block_edges = map_groups(
        block_members,
        ["group", "block"],
        partial(_link_within_block, linked),
        _BLOCK_LINKS_SCHEMA,
    )
    is_unanchored = F.col("stray") & (F.col("block") == primary_block)
    block_edges, metrics = materialize_with_metrics(
        block_edges.filter("blocks > 1 OR id != other"),
        strays=F.count_if(is_unanchored),
    )
    edges = block_edges.select("id", "other")
    if metrics["strays"]:
        primary_rows = block_edges.filter(
            (F.col("blocks") > 1) & (F.col("block") == primary_block)
        )
        edges = edges.union(materialize(_link_across_blocks(primary_rows, linked)))
    return edges


def _link_within_block(linked: Comparison, block: pa.RecordBatch) -> Columns:
    """Link each member to the minimum id in its local component. Multi-block groups keep payloads for the second pass."""
    passthrough_cols = ("group", "blocks", "block", "weight", "id")
    group, num_blocks, block_id, weight, ids = (
        block[name].to_numpy() for name in passthrough_cols
    )
    adjacency = linked(block["payload"])
    component_ids = _min_id_by_label(label_components(adjacency), ids)
    is_unanchored = np.zeros(len(ids), bool)
    payloads = pa.nulls(len(ids), pa.binary())
    if num_blocks[0] > 1:
        # Use only edges between anchors so that every block picks the same main component.
        anchors = np.flatnonzero(block["anchor"].to_numpy(zero_copy_only=False))
        anchors = anchors[np.argsort(ids[anchors])]
        main_label = np.bincount(
            label_components(adjacency[np.ix_(anchors, anchors)])
        ).argmax()
        is_unanchored = component_ids != component_ids[anchors[main_label]]
        payloads = block["payload"].cast(pa.binary())
    return (
        group,
        num_blocks,
        block_id,
        weight,
        ids,
        component_ids,
        is_unanchored,
        payloads,
    )


def _link_across_blocks(block_edges: DataFrame, linked: Comparison) -> DataFrame:
    """Hash each group's unanchored members into block-sized buckets (`party`) and compare each bucket with every block."""
    bucket_counts = (
        block_edges.filter("stray")
        .groupBy("group")
        .agg(F.ceil(F.sum("weight")).alias("parties"))
    )
    members = lookup_join(
        block_edges, materialize_with_size(bucket_counts), ["group"], "inner"
    )
    bucket_id = F.pmod(F.xxhash64("id", F.lit("party")), "parties")
    block_tiles = F.transform(
        _index_range("parties"), lambda bucket: F.struct("block", bucket.alias("party"))
    )
    bucket_tiles = F.transform(
        _index_range("blocks"),
        lambda block: F.struct(block.alias("block"), bucket_id.alias("party")),
    )
    tile_keys = F.when(
        F.col("stray"), F.array_union(block_tiles, bucket_tiles)
    ).otherwise(block_tiles)

    def link_components(tile: pa.RecordBatch) -> Columns:
        component_ids = tile["other"].to_numpy()
        merged_ids = _min_id_by_label(
            label_components(linked(tile["payload"])), component_ids
        )
        return list(
            np.unique(
                np.stack([component_ids, merged_ids])[:, component_ids != merged_ids],
                axis=1,
            )
        )

    tiles = members.select("group", "other", "payload", F.inline(tile_keys))
    return map_groups(
        tiles, ["group", "block", "party"], link_components, "id long, other long"
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _min_id_by_label(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]
