"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.batches import byte_view, positions_from_lengths

# Sentinel left extension for a suffix at the start of its text, or for an interval of suffixes
# whose preceding bytes differ (left-diverse).
_DIVERSE = -1


class SuffixArray:
    """A suffix array over short texts, with longest common prefixes (LCP) and preceding bytes.

    Only suffixes of at least `min_length` bytes are indexed. Suffix ids follow text order, and
    `text_of` and `offset_of` map each id to its text index and start offset.
    """

    def __init__(self, texts: pa.Array, min_length: int) -> None:
        data, offsets = byte_view(texts)
        counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
        self.text_of = np.repeat(np.arange(len(texts)), counts)
        self.offset_of = positions_from_lengths(counts)
        starts = offsets[self.text_of] + self.offset_of
        lengths = (offsets[self.text_of + 1] - starts).astype(np.int32)

        # Zero-pad each suffix and append its length to get an order-preserving, fixed-width key.
        width = lengths.max(initial=0) + 4
        keys = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
            starts
        ]
        keys *= np.arange(width, dtype=np.int32) < lengths[:, None]
        keys[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
        self._order = np.argsort(keys.view(f"S{width}").ravel(), kind="stable")

        keys = keys[self._order]
        lengths = lengths[self._order]
        mismatch = keys[1:] != keys[:-1]
        mismatch[:, -1] = True
        self._common = np.zeros(len(starts), np.int64)
        self._common[1:] = np.minimum(
            mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self._common[self._common < min_length] = 0
        prev_bytes = np.where(
            self.offset_of > 0, data[starts - 1].astype(np.int16), _DIVERSE
        )
        self._before = prev_bytes[self._order]

    def maximal_repeats(self) -> Iterator[tuple[int, list[int]]]:
        """Yield `(length, suffix_ids)` for each repeat that cannot be extended left or right.

        Traverses the LCP intervals bottom-up in a single pass using a stack. Each interval's common
        prefix is right-maximal, and is a maximal repeat if the preceding bytes also differ.
        """
        mask = self._in_diverse_subtree()
        order, lcp, prev_bytes = (
            values[mask].tolist()
            for values in (self._order, self._common, self._before)
        )
        # Open intervals, as [LCP length, left bound, left extension].
        stack = [[0, 0, _DIVERSE]]
        for end, (depth, extension) in enumerate(zip([*lcp[1:], 0], prev_bytes), 1):
            left = end - 1
            while depth < stack[-1][0]:
                length, left, interval_extension = stack.pop()
                if interval_extension != extension or interval_extension == _DIVERSE:
                    extension = _DIVERSE
                    yield length, order[left:end]
            if depth > stack[-1][0]:
                stack.append([depth, left, extension])
            elif stack[-1][2] != extension:
                stack[-1][2] = _DIVERSE

    def _in_diverse_subtree(self) -> np.ndarray:
        """Return a mask that prunes subtrees with a single preceding byte (the common case)."""
        prev_bytes = self._before
        subtree_ids = np.cumsum(self._common == 0)
        is_diverse = (self._common > 0) & (
            (prev_bytes != np.roll(prev_bytes, 1)) | (prev_bytes == _DIVERSE)
        )
        return np.bincount(subtree_ids, is_diverse)[subtree_ids] > 0
