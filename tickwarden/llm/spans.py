"""Find and replace text spans using only column expressions. Offsets are zero-based and measured in code points.

All operations are row-local, so they need no shuffle, and run in roughly linear time regardless of the span count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.evaluation import bind_once

_CONTEXT_LENGTH = 32
_SCAN_BLOCK = 128
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running sum or maximum of counts. Scans in blocks, as each append copies the array."""

    def append_total(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        prefixes = F.slice(
            F.aggregate(totals, F.array(F.lit(0)), append_total), 1, F.size(blocks)
        )
        scanned = F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.aggregate(block, F.array(prefix), append_total),
        )
        return F.array_prepend(
            F.flatten(
                F.transform(scanned, lambda block: F.slice(block, 2, _SCAN_BLOCK))
            ),
            0,
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as `start`, `end`, `value` and `before` (the preceding context).

    `pattern` must not produce empty matches.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(ends: Column, value: Column, i: Column) -> Column:
            return F.struct(
                (ends[i + 1] - F.length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_LENGTH)).alias("before"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        end_offsets = prefix_scan(offset_deltas, lambda acc, delta: acc + delta)
        return bind_once(
            end_offsets,
            lambda ends: F.transform(
                values, lambda value, i: build_match(ends, value, i)
            ),
        )

    def locate_if_matched(values: Column) -> Column:
        matches = bind_once(
            F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched)


def build_placeholder_edits(spans: Column) -> Column:
    """Build edits (`start`, `end`, `replacement`) that replace spans with `[KIND]` placeholders.

    Spans must be sorted by start. Overlapping portions are trimmed.
    """

    def to_edits(spans: Column, max_ends: Column) -> Column:
        def to_edit(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            start = F.greatest(span.start, max_ends[i])
            return F.struct(
                start.alias("start"),
                span.end.alias("end"),
                placeholder.alias("replacement"),
            )

        return F.filter(F.transform(spans, to_edit), lambda edit: edit.start < edit.end)

    def max_end(acc: Column, end: Column) -> Column:
        return F.greatest(acc, end)

    return bind_once(
        spans,
        lambda bound: bind_once(
            prefix_scan(bound.end, max_end), lambda max_ends: to_edits(bound, max_ends)
        ),
    )


def replace(text: Column, edits: Column) -> Column:
    """Apply sorted, non-overlapping edits to the text. Slices it as UTF-32 for constant-time access by offset."""

    def rebuild_text(edits: Column, utf32: Column) -> Column:
        def slice_after_edit(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(edits, i).end, F.lit(0))
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        parts = F.transform(
            edits,
            lambda edit, i: F.concat(
                slice_after_edit(i - 1, edit.start), edit.replacement
            ),
        )
        return F.concat(
            F.array_join(parts, ""), slice_after_edit(F.size(edits) - 1, F.length(text))
        )

    def rebuild_if_edited(edits: Column) -> Column:
        edited_text = bind_once(
            F.encode(text, "UTF-32"), lambda utf32: rebuild_text(edits, utf32)
        )
        return F.when(F.size(edits) > 0, edited_text).otherwise(text)

    return bind_once(edits, rebuild_if_edited)
