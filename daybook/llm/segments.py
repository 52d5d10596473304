"""Split texts into short segments so that identical byte windows always share an anchor.

A window's anchor is the minimum hash of its n-grams, as in winnowing (Schleimer et al., 2003). It
depends only on the window's bytes, and adjacent windows usually share it. A segment covers a run of
windows with the same anchor, and is shorter than twice the window size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from daybook.llm.batches import mix_hash, positions_from_lengths, run_starts

_WINDOWS_PER_BATCH = 1 << 16


def compute_segments(
    text: bytes, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment anchors and boundaries (start offsets followed by the window count).

    A run containing a repeated window is split into at least two segments. An anchor with a single
    segment therefore has no repeats, and one whose segments are all identical has no repeats other
    than those copies.
    """
    n_windows = max(len(text) - window_size + 1, 0)
    anchors, starts = [np.empty(0, np.uint64)], []
    for offset in range(0, n_windows, _WINDOWS_PER_BATCH):
        block = np.frombuffer(text, np.uint8)[
            offset : offset + _WINDOWS_PER_BATCH + window_size - 1
        ]
        ngram_hashes = mix_hash(
            _rolling_reduce(block.astype(np.uint64), ngram_size, _combine_hashes)
        )
        min_hashes = _rolling_reduce(
            ngram_hashes, window_size - ngram_size + 1, lambda a, b, _: np.minimum(a, b)
        )
        segment_starts = run_starts(min_hashes)
        # Find ties, where the minimum n-gram leaves the window and an equal one replaces it.
        is_min_evicted = ngram_hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        ties = 1 + np.flatnonzero(is_min_evicted & (min_hashes[:-1] == min_hashes[1:]))
        if len(ties):
            segment_starts = _split_periodic_runs(
                segment_starts, ties, len(min_hashes), window_size - ngram_size + 1
            )
        anchors.append(min_hashes[segment_starts])
        starts.append(offset + segment_starts)
    return mix_hash(np.concatenate(anchors)).view(np.int64), np.concatenate(
        [*starts, [n_windows]]
    )


def _split_periodic_runs(
    starts: np.ndarray, ties: np.ndarray, end: int, max_windows: int
) -> np.ndarray:
    """Split each run at its first tie, then into chunks of at most `max_windows` windows."""
    starts = np.union1d(starts, ties[run_starts(np.searchsorted(starts, ties))])
    chunk_counts = -(-np.diff(starts, append=end) // max_windows)
    return np.repeat(starts, chunk_counts) + max_windows * positions_from_lengths(
        chunk_counts
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling; the last two halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Combine the polynomial hashes of two `length`-byte strings, using the FNV prime as base."""
    return left * np.uint64(pow(0x100000001B3, length, 1 << 64)) + right
