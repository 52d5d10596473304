"""Sparse feature extraction for document quality scoring."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.batches import byte_view, hash_strings, split_words

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:!?'\"()-",
    bytes(range(0x80, 0x100)),
)
# Nine word and line statistics, one ratio per byte class above, and one for all other bytes.
_STATISTICS = 9 + len(_BYTE_CLASSES) + 1
# Each statistic is interpolated between its two nearest knots to allow non-linear effects.
_KNOTS = 12
STRUCTURE_SLOTS = _STATISTICS * _KNOTS


class Features(NamedTuple):
    """A sparse COO matrix with one row per document, sorted by row. No row is empty."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def extract_features(
    texts: pa.Array, metadata: pa.Array, n_hash_buckets: int
) -> Features:
    """Build features from text statistics, hashed words and the lists of hashes in `metadata`.

    Each document's word features have unit L2 norm, regardless of its length.
    """
    texts = texts.fill_null("")
    words, word_rows = split_words(pc.utf8_lower(texts))
    hashes = hash_strings(words)
    n_words = np.bincount(word_rows, minlength=len(texts))

    position = _compute_text_statistics(texts, words, word_rows, hashes).clip(0, 1) * (
        _KNOTS - 1
    )
    lower_knot = np.minimum(position.astype(np.int64), _KNOTS - 2)
    lower_slots = (lower_knot + _KNOTS * np.arange(_STATISTICS)).ravel()
    upper_weights = (position - lower_knot).ravel()
    statistic_rows = np.repeat(np.arange(len(texts)), _STATISTICS)

    rows, slots, counts = _count_by_row(word_rows, hashes % np.uint64(n_hash_buckets))
    metadata_rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(metadata).to_numpy()
    )
    metadata_slots = metadata.flatten().to_numpy() % n_hash_buckets
    feature_groups = [
        (statistic_rows, lower_slots, 1 - upper_weights),
        (statistic_rows, lower_slots + 1, upper_weights),
        (rows, STRUCTURE_SLOTS + slots, np.sqrt(counts / n_words[rows])),
        (metadata_rows, STRUCTURE_SLOTS + metadata_slots, np.ones(len(metadata_slots))),
    ]
    rows, slots, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    return Features(
        rows[order], slots[order].astype(np.int32), values[order].astype(np.float32)
    )


def _compute_text_statistics(
    texts: pa.Array, words: pa.Array, word_rows: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, each scaled to approximately [0, 1]."""

    def row_sum(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, minlength=len(texts))

    def row_mean(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return row_sum(rows, values) / np.maximum(row_sum(rows), 1)

    n_words = np.maximum(row_sum(word_rows), 1)
    word_lengths = pc.utf8_length(words).to_numpy()
    distinct_word_rows, _, word_counts = _count_by_row(
        word_rows, hashes >> np.uint64(32)
    )

    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_rows = pc.list_parent_indices(line_lists).to_numpy()
    distinct_line_rows, _, _ = _count_by_row(
        line_rows, hash_strings(lines) >> np.uint64(32)
    )
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    ends_sentence = pc.is_in(last_chars, pa.array(list('.!?"'))).to_numpy(
        zero_copy_only=False
    )

    return np.column_stack(
        [
            np.log(n_words) / 10,
            row_mean(word_rows, word_lengths) / 12,
            row_mean(word_rows, word_lengths <= 3),
            row_mean(word_rows, word_lengths >= 12),
            row_sum(distinct_word_rows) / n_words,
            np.sqrt(np.sqrt(row_sum(distinct_word_rows, word_counts**2)) / n_words),
            np.log1p(n_words / row_sum(line_rows)) / 7,
            row_sum(distinct_line_rows) / row_sum(line_rows),
            row_mean(line_rows, ends_sentence),
            np.sqrt(_byte_class_ratios(texts)),
        ]
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = byte_view(texts)
    sizes = np.diff(offsets)
    flat_indices = (
        np.repeat(n_classes * np.arange(len(sizes)), sizes) + byte_to_class[data]
    )
    counts = np.bincount(flat_indices, minlength=n_classes * len(sizes)).reshape(
        -1, n_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _count_by_row(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, key) pairs and their counts. Keys must fit in 32 bits."""
    pairs, counts = np.unique(rows << 32 | keys.astype(np.int64), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
