"""SentencePiece encoding (shared-prefix Viterbi) and decoding.

Each task splits a chunk of texts at word boundary markers, then deduplicates and sorts the words.
Processing them in order is a depth-first trie traversal: the forward scores of one word stay on a
stack, so the next word only computes the scores after their common prefix.

For a unigram model, the best path is the most probable one. For a BPE model, a piece may follow
another only if applying the merges to their concatenation yields the same two pieces. Exactly one
path meets that condition, and it is the byte-pair encoding (Berglund and van der Merwe, 2023), so
the ids match those the model was trained with.

Rows are processed independently, with no shuffle and no dependence on document ids. Null input
returns null, and empty text an empty list. As in SentencePiece, a literal U+2581 decodes as a space.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from daybook.llm.batches import (
    binary_array,
    byte_view,
    chunked_udf,
    chunk_slices,
    list_array,
    lengths_to_offsets,
)
from daybook.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel

# Larger chunks reuse more words and prefixes but need more memory.
_CHUNK_BYTES = 8 << 20
_CACHE_ENTRIES = 300_000
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def encode_documents(
    docs: DataFrame, model: PieceModel, output: str = "token_ids"
) -> DataFrame:
    """Encode the `text` column and add the token ids as `output`."""
    encode_udf = chunked_udf(Encoder(model).encode, "array<int>", _CHUNK_BYTES)
    return docs.withColumn(output, encode_udf("text"))


def decode_documents(
    docs: DataFrame, model: PieceModel, ids_col: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Decode the token ids in `ids_col` and add the text as `output`.

    Null and out-of-vocabulary ids decode as the unknown piece. Invalid UTF-8 bytes decode as
    U+FFFD.
    """
    return docs.withColumn(
        output, chunked_udf(partial(_decode, model), "string")(ids_col)
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids` and `round_trip` (whether they decode to the original text) in one pass."""
    encoder = Encoder(model)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        round_trip_ok = pc.equal(_decode(model, ids), texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "same"])

    encoded = chunked_udf(
        encode_chunk, "struct<ids: array<int>, same: boolean>", _CHUNK_BYTES
    )("text")
    return docs.withColumn("token_ids", encoded).withColumns(
        {"token_ids": col("token_ids.ids"), "round_trip": col("token_ids.same")}
    )


def _decode(model: PieceModel, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id
    )
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    joined = pc.binary_join(
        list_array(pa.array(model.surfaces).take(valid_ids), offsets), b""
    )
    texts = [
        text.decode(errors="replace").removeprefix(model.prefix)
        for text in joined.to_pylist()
    ]
    return pc.if_else(lists.is_valid(), pa.array(texts, pa.string()), None)


class Encoder:
    """Encodes chunks of texts, caching vocabulary lookups and merge results across chunks."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._unknown_score = (
            min(score for _, score in model.pieces.values()) - _UNKNOWN_PENALTY
        )
        self._prefixes = {
            piece[:end] for piece in model.pieces for end in range(len(piece) + 1)
        }
        self._endings = _Cache(self._pieces_ending)
        self._merges = _Cache(self._merge_history)
        self._may_follow = _Cache(self._stay_apart)

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._marked_words(texts)
        dict_encoded = words.dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary)
        ids, word_offsets = self._walk(
            _iter_strings(dict_encoded.dictionary.take(order))
        )
        inverse_order = np.argsort(order.to_numpy())
        encoded = (
            list_array(np.asarray(ids), np.asarray(word_offsets))
            .take(inverse_order)
            .take(dict_encoded.indices)
        )
        offsets = encoded.offsets.take(text_offsets)
        return pa.ListArray.from_arrays(offsets, encoded.values, mask=texts.is_null())

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading boundary markers, and each text's offset in them."""
        normalize = SentencePieceProcessor(model_proto=self._model.serialized).normalize
        normalized = pa.array(
            (normalize(text or "") for text in _iter_strings(texts)), pa.string()
        )
        data, offsets = byte_view(normalized)
        byte0, byte1, byte2 = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers[np.diff(markers, prepend=-1) != 3]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries).cast(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _walk(self, sorted_words: Iterable[str]) -> tuple[array, array]:
        """Run Viterbi over sorted words and return the flattened token ids and per-word offsets."""
        endings = self._endings
        may_follow = self._may_follow
        is_bpe = self._model.is_bpe
        unknown_ids = (self._model.unknown_id,)
        # One entry per depth: (forward score, last piece, its ids, suffix a piece could extend).
        path = [(0.0, "", (), "")]
        ids = array("i")
        word_offsets = array("i", [0])
        prev_word = ""
        for word in sorted_words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]

            for char in word[prefix_length:]:
                context, candidates = endings[path[-1][3] + char]
                best = None
                for piece, length, score, piece_ids in candidates:
                    prev_state = path[-length]
                    if is_bpe:
                        if may_follow[prev_state[1], piece]:
                            best = (prev_state[0] + score, piece, piece_ids, context)
                            break
                    elif best is None or prev_state[0] + score > best[0]:
                        best = (prev_state[0] + score, piece, piece_ids, context)
                path.append(best)

            backtrace, depth = [], len(word)
            while depth:
                _, piece, piece_ids, _ = path[depth]
                # Collapse consecutive unknown characters into a single unknown piece.
                if piece_ids != unknown_ids or backtrace[-1:] != [unknown_ids]:
                    backtrace.append(piece_ids)
                depth -= len(piece)
            for piece_ids in reversed(backtrace):
                ids.extend(piece_ids)
            word_offsets.append(len(ids))
            prev_word = word
        return ids, word_offsets

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that is a piece prefix, and the pieces `text` ends with."""
        model = self._model
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            (piece, len(piece), model.pieces[piece][1], (model.pieces[piece][0],))
            for piece in suffixes
            if piece in model.pieces
        ]
        char = text[-1]
        if char not in model.pieces:
            fallback_ids = tuple(
                model.byte_ids[byte] for byte in char.encode() if model.byte_ids
            )
            candidates.append(
                (char, 1, self._unknown_score, fallback_ids or (model.unknown_id,))
            )
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on `piece`, recording the merge score and first/last symbols before each step."""
        pieces = self._model.pieces
        symbols = list(piece)
        history = []
        while True:
            pairs = map(str.__add__, symbols, symbols[1:])
            scores = [
                pieces[pair][1] if pair in pieces else -math.inf for pair in pairs
            ]
            best_score = max(scores, default=-math.inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE produces both pieces without merging across their boundary."""
        left, right = pair
        right_history = self._merges[right]
        if not left or right_history[-1][1] != right:
            return right_history[-1][1] == right
        left_history, i, j = self._merges[left], 0, 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_history[i],
                right_history[j],
            )
            cross_merge = self._model.pieces.get(last + first)
            # Ties go to the leftmost merge.
            if (
                cross_merge
                and cross_merge[1] > left_score
                and cross_merge[1] >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


class _Cache(dict):
    """A bounded cache that computes values on a miss and clears all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def _iter_strings(values: pa.Array) -> Iterator[str | None]:
    for chunk_slice in chunk_slices(values, 1 << 16):
        yield from values[chunk_slice].to_numpy(zero_copy_only=False)
