"""Maintain exact token counts incrementally across edits, without re-encoding whole documents.

Each text is split into leaves of a few hundred bytes, at pre-token boundaries that depend only on the two adjacent
characters. An edit therefore affects only the tokens of the leaves it overlaps or is adjacent to. Those leaves are
re-encoded, and a segment tree propagates the change to the document total.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm import ragged
from tickwarden.llm.encoding import Encoder, encoder_for, broadcast_tokenizer
from tickwarden.llm.segment_tree import TOKENS, SegmentTree
from tickwarden.llm.tables import text_or_empty
from tickwarden.llm.tasks import Columns, map_text_batches
from tickwarden.operators.joins import repartition_if_small

LEAF_BYTES = 256

_INDEX_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"


def index_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Build a token index with `doc_id`, `text`, `tree` and `n_tokens`. Materialize it and pass it to `apply_edits`.

    Null text becomes an empty string with 0 tokens, and long texts are not truncated. Each row is indexed
    independently, including rows with duplicate or null ids. Other columns are ignored. Empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def index_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        trees = list(
            map(
                SegmentTree.over,
                _build_leaves(encoder_for(tokenizer.value), batch["text"], leaf_bytes),
            )
        )
        yield *batch.columns, [tree.to_bytes() for tree in trees], [
            tree.total(TOKENS) for tree in trees
        ]

    return map_text_batches(
        repartition_if_small(docs.select("doc_id", text_or_empty().alias("text"))),
        index_batch,
        _INDEX_SCHEMA,
    )


def apply_edits(
    index: DataFrame,
    edits: Column,
    tokenizer_path: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Apply `edits` to the index, adding `n_tokens_before`, `n_edits` and `n_reencoded` (characters re-encoded).

    `edits` is an array of (`start`, `end`, `replacement`) per row, with code point offsets into the current text. To
    apply a table of edits, join them to the index as such an array. The tokenizer must be the one that built the index.

    Edits are applied in order of start, end and replacement. Out-of-range offsets are clamped to the text, and an edit
    that overlaps an earlier one starts where that one ends. A null replacement deletes the span. A null array, or an
    edit with a null start or end, is a no-op. Rows, other columns and empty input are handled as in `index_tokens`.
    """
    tokenizer = broadcast_tokenizer(index.sparkSession, tokenizer_path)

    def update_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        has_edits = pc.greater(batch["edits"].value_lengths().fill_null(0), 0)
        unchanged = batch.filter(pc.invert(has_edits))
        edited = batch.filter(has_edits)
        zeros = np.zeros(unchanged.num_rows, np.int64)
        yield *unchanged.columns[:4], unchanged["n_tokens"], zeros, zeros
        yield _edit_rows(encoder_for(tokenizer.value), edited, leaf_bytes)

    valid_edits = F.filter(
        edits, lambda edit: edit.start.isNotNull() & edit.end.isNotNull()
    )
    with_edits = index.select(
        "doc_id", "text", "tree", "n_tokens", valid_edits.alias("edits")
    )
    return map_text_batches(
        with_edits,
        update_batch,
        f"{_INDEX_SCHEMA}, n_tokens_before long, n_edits long, n_reencoded long",
    )


@dataclass
class _DirtyRegion:
    """A run of adjacent leaves to re-encode. `parts` holds their new text up to offset `done` in the original text."""

    slots: range
    done: int
    end: int
    parts: list[str] = field(default_factory=list)


def _edit_rows(encoder: Encoder, batch: pa.RecordBatch, leaf_bytes: int) -> Columns:
    trees = list(map(SegmentTree.from_bytes, batch["tree"].to_pylist()))
    edited = list(
        map(_edit_text, batch["text"].to_pylist(), trees, batch["edits"].to_pylist())
    )
    dirty_texts = pa.array(
        [text for _, regions in edited for text in regions.values()], pa.large_string()
    )
    leaves = iter(_build_leaves(encoder, dirty_texts, leaf_bytes))
    trees = [
        tree.replace({slots: next(leaves) for slots in regions})
        for tree, (_, regions) in zip(trees, edited)
    ]
    return (
        batch["doc_id"],
        [text for text, _ in edited],
        [tree.to_bytes() for tree in trees],
        [tree.total(TOKENS) for tree in trees],
        batch["n_tokens"],
        batch["edits"].value_lengths(),
        [sum(map(len, regions.values())) for _, regions in edited],
    )


def _edit_text(
    text: str, tree: SegmentTree, edits: list[dict]
) -> tuple[str, dict[range, str]]:
    """Return the edited text and the new text of each leaf range that overlaps or is adjacent to an edit."""
    regions: list[_DirtyRegion] = []
    text_parts, cursor = [], 0
    for start, end, replacement in sorted(
        (edit["start"], edit["end"], edit["replacement"] or "") for edit in edits
    ):
        start = min(max(start, cursor), len(text))
        end = min(max(end, start), len(text))
        (first_leaf, low, _), (last_leaf, _, high) = tree.find(start - 1), tree.find(
            end
        )
        if not regions or first_leaf not in regions[-1].slots:
            regions.append(_DirtyRegion(range(first_leaf, last_leaf + 1), low, high))
        region = regions[-1]
        region.parts += [text[region.done : start], replacement]
        text_parts += [text[cursor:start], replacement]
        region.slots, region.done, region.end, cursor = (
            range(region.slots.start, last_leaf + 1),
            end,
            high,
            end,
        )
    dirty_texts = {
        region.slots: "".join(region.parts) + text[region.done : region.end]
        for region in regions
    }
    return "".join(text_parts) + text[cursor:], dirty_texts


def _build_leaves(
    encoder: Encoder, texts: pa.Array, leaf_bytes: int
) -> list[np.ndarray]:
    """Return the character and token counts of each text's leaves.

    A leaf groups the segments that start in the same `leaf_bytes`-sized block.
    """
    data, byte_bounds, _, id_bounds, text_bounds = encoder.segments(texts)
    offsets = byte_bounds[:-1] - np.repeat(
        byte_bounds[text_bounds[:-1]], np.diff(text_bounds)
    )
    is_boundary = np.diff(offsets // leaf_bytes, prepend=-1, append=-1) != 0
    is_boundary[text_bounds] = True
    leaf_bounds = np.flatnonzero(is_boundary)
    leaves = np.diff(
        np.stack(
            [
                ragged.byte_to_char_offsets(data, byte_bounds[leaf_bounds]),
                id_bounds[leaf_bounds],
            ],
            axis=1,
        ),
        axis=0,
    )
    return [
        leaves[start:end]
        for start, end in pairwise(np.searchsorted(leaf_bounds, text_bounds))
    ]
