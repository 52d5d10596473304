"""Helpers for processing Arrow batches with NumPy, in chunks that bound task memory usage."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_SIZE = 2 << 20


def chunk_bounds(sizes: np.ndarray, limit: int = CHUNK_SIZE) -> Iterator[slice]:
    """Split rows into slices of total size about `limit`, exceeding it by at most one row."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def chunk_slices(values: pa.Array, limit: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return slices of about `limit` bytes (string arrays) or `limit` elements (list arrays)."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return chunk_bounds(length_func(values).fill_null(0).to_numpy(), limit)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


def chunked_udf(
    func: Callable[..., pa.Array], result_type: str, limit: int = CHUNK_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` in chunks sized by its first argument."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            args = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunk_slices(args[0], limit):
                yield func(*(arg[row_slice] for arg in args))
        release_memory()

    # Mark as nondeterministic so the optimizer cannot copy the call into a filter and run it twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of
    earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at the given row `offsets`."""
    data = np.ascontiguousarray(data)
    row_bytes = data[:1].nbytes
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` on ASCII whitespace and return the words with their source row indices."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively with the Fibonacci hashing multiplier (2^64 / golden ratio)."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def positions_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(n)` for each `n` in `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_positions(*keys: np.ndarray) -> np.ndarray:
    """Return the position of each row within its run of equal `keys`."""
    return positions_from_lengths(np.diff(run_starts(*keys), append=len(keys[0])))


def pack_by_bucket(
    buckets: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack records into one row per bucket, serializing each column's values as bytes.

    Shuffling packed rows is much cheaper than shuffling one row per small record.
    """
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: binary_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **packed}
    )


def packed_schema(fields: Iterable[str]) -> str:
    return ", ".join(["bucket bigint", *(f"{name} binary" for name in fields)])


def unpack_columns(
    batch: pa.RecordBatch | pa.Table, fields: Mapping[str, type]
) -> dict[str, np.ndarray]:
    return {
        name: np.frombuffer(b"".join(batch[name].to_pylist()), dtype)
        for name, dtype in fields.items()
    }
