"""A segment tree over text chunks that stores character and token counts for each subtree."""

from collections.abc import Mapping

import numpy as np

CHARACTERS, TOKENS = 0, 1
_SUM_TYPE = np.dtype("<i4")


class SegmentTree:
    """An array-backed complete binary tree: node 1 is the root, and node `n` has children `2n` and `2n + 1`."""

    def __init__(self, sums: np.ndarray) -> None:
        self._sums = sums
        self._width = len(sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from (character count, token count) rows, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), _SUM_TYPE))
        tree._assign(range(width), leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, _SUM_TYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    def total(self, metric: int) -> int:
        """Return the total `CHARACTERS` or `TOKENS` count of the text."""
        return int(self._sums[1, metric])

    def find(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character `offset`, clamped to the text."""
        char_counts = self._sums[:, CHARACTERS]
        node = 1
        start = 0
        offset = max(min(offset, char_counts[1] - 1), 0)
        while node < self._width:
            node *= 2
            if offset >= start + char_counts[node]:
                start = start + int(char_counts[node])
                node = node + 1
        return node - self._width, start, start + int(char_counts[node])

    def replace(self, changes: Mapping[range, np.ndarray]) -> "SegmentTree":
        """Replace ranges of leaves, given in ascending order, and update their ancestors' sums.

        If a range has too few slots, a new tree is built from the leaf counts, without reading the text.
        """
        if all(len(leaves) <= len(slots) for slots, leaves in changes.items()):
            for slots, leaves in changes.items():
                self._assign(slots, leaves)
            return self
        old_leaves = self._sums[self._width :]
        parts = []
        cursor = 0
        for slots, leaves in changes.items():
            parts += [old_leaves[cursor : slots.start], leaves]
            cursor = slots.stop
        merged_leaves = np.concatenate([*parts, old_leaves[cursor:]])
        return SegmentTree.over(merged_leaves[merged_leaves[:, CHARACTERS] > 0])

    def _assign(self, slots: range, leaves: np.ndarray) -> None:
        low = self._width + slots.start
        high = self._width + slots.stop
        sums = self._sums
        sums[low:high] = 0
        sums[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            sums[low:high] = (
                sums[2 * low : 2 * high : 2] + sums[2 * low + 1 : 2 * high : 2]
            )
