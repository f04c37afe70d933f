"""SentencePiece encoding with a streaming Viterbi search, and decoding.

The search reads one character at a time and keeps the best path to each boundary. Lookback is
bounded by the maximum piece length, so only the paths to the last few boundaries can be extended.
Once their backpointers converge on one boundary, everything before it is final and is emitted.

A unigram model scores a path by the sum of its pieces' log probabilities. A BPE model has merge
ranks instead, but its encoding is the only path on which every pair of adjacent pieces, encoded in
isolation, yields that same pair. With that rule as the transition score, the same search produces
exactly the ids of the ``sentencepiece`` library, which is used only for loading and normalisation.
"""

import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from orderloom.llm import arrays
from orderloom.llm.tokens import CHUNK_BYTES, CachedWordEncoder, broadcast_vocabulary

# SentencePiece model format constants: the whitespace marker, the unknown token's text and penalty,
# and the protobuf field numbers and enum values used here.
SPACE_MARKER = "▁"
_UNKNOWN_TEXT, _UNKNOWN_PENALTY = " ⁇ ", 10.0
_PIECE_FIELD, _TRAINER_FIELD, _KIND_FIELD = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5

_MAX_REMEMBERED = 2**18


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf field numbers and values, to read two settings the library does not expose."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field, message[offset : offset + size]
            offset += size


def _is_bpe_model(model_proto: bytes) -> bool:
    model_type = _UNIGRAM
    for field, payload in _iter_protobuf_fields(model_proto):
        if field == _TRAINER_FIELD:
            model_type = dict(_iter_protobuf_fields(payload)).get(
                _KIND_FIELD, model_type
            )
        elif field == _PIECE_FIELD:
            if dict(_iter_protobuf_fields(payload)).get(_KIND_FIELD) in (
                _USER_DEFINED,
                _UNUSED,
            ):
                raise ValueError(
                    "models with user-defined or unused pieces are not supported"
                )
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model_type == _BPE


class _LatticeEdge:
    """A piece in the Viterbi lattice, with a cache of which pieces may precede it."""

    __slots__ = ("text", "back", "score", "ids", "follows")

    def __init__(self, text: str, score: float, ids: list[int]) -> None:
        self.text = text
        self.back = -len(text)
        self.score = score
        self.ids = ids
        self.follows: dict[str, bool] = {}


class _SearchState:
    """An automaton state: the longest input suffix that prefixes a piece, and the matches here."""

    __slots__ = ("recent", "pieces", "next")

    def __init__(self, suffix: str, pieces: list[_LatticeEdge]) -> None:
        self.recent, self.pieces = suffix, pieces
        self.next: dict[str, _SearchState] = {}


_START_EDGE = _LatticeEdge("", 0.0, [])


def _find_convergence_point(best_edges: list[_LatticeEdge], lookback: int) -> int:
    """Return the last boundary shared by all paths that end within ``lookback`` of the end."""
    boundary = len(best_edges) - 1
    survivors = set(range(boundary - lookback, boundary + 1))
    while len(survivors) > 1:
        if boundary in survivors:
            survivors.remove(boundary)
            survivors.add(boundary + best_edges[boundary].back)
        boundary -= 1
    return survivors.pop()


def _path(best_edges: list[_LatticeEdge], boundary: int) -> list[int]:
    ids: list[int] = []
    while boundary:
        piece = best_edges[boundary]
        ids += piece.ids[::-1]
        boundary += piece.back
    return ids[::-1]


class PieceModel:
    """A SentencePiece tokenizer backed by a streaming Viterbi search."""

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._by_merges = _is_bpe_model(model_proto)
        self._normalize = processor.normalize
        self._unknown_id = processor.unk_id()
        self._adds_blank = processor.normalize("a").startswith(SPACE_MARKER)
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                self._ids[piece], self._scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self.window = max(map(len, self._ids))
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[: end + 1] for piece in self._ids for end in range(len(piece))
        }
        self._spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        )
        self._lexicon = CachedWordEncoder(self._encode_words)
        self._positions = {"": _SearchState("", [])}
        self._pieces = {}
        self._n_remembered = 0

    def _make_room(self) -> None:
        """Count a new cache entry, clearing the lazy transition and pair caches when full."""
        self._n_remembered = (self._n_remembered + 1) % _MAX_REMEMBERED
        if not self._n_remembered:
            for state in self._positions.values():
                state.next.clear()
            for piece in self._pieces.values():
                piece.follows.clear()

    def _piece(self, text: str) -> _LatticeEdge:
        if text not in self._pieces:
            fallback_ids = [
                self._byte_ids[byte] for byte in text.encode() if self._byte_ids
            ]
            ids = (
                [self._ids[text]]
                if text in self._ids
                else fallback_ids or [self._unknown_id]
            )
            self._pieces[text] = _LatticeEdge(
                text, self._scores.get(text, self._unknown_score), ids
            )
        return self._pieces[text]

    def _step(self, state: _SearchState, character: str) -> _SearchState:
        self._make_room()
        candidates = (
            state.recent[start:] + character for start in range(len(state.recent))
        )
        suffixes = [suffix for suffix in candidates if suffix in self._prefixes]
        longest_suffix = [*suffixes, character][0]
        if longest_suffix not in self._positions:
            texts = [*(suffix for suffix in suffixes if suffix in self._ids), character]
            self._positions[longest_suffix] = _SearchState(
                longest_suffix, list(map(self._piece, texts))
            )
        return state.next.setdefault(character, self._positions[longest_suffix])

    def _may_follow(self, before: str, piece: _LatticeEdge) -> bool:
        """Check whether BPE merges, applied by rank and leftmost first, reproduce the pair."""
        self._make_room()
        symbols = list(before + piece.text)
        while True:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if max(scores, default=-math.inf) == -math.inf:
                return piece.follows.setdefault(
                    before, symbols == [before, piece.text][not before :]
                )
            merge_idx = scores.index(max(scores))
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def stream(self, characters: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of normalised text in chunks as they become final."""
        state = self._positions[""]
        is_bpe = self._by_merges
        chars_until_check = self.window
        # For each boundary since the last emitted chunk: its best path's last edge and score.
        best_edges, best_scores = [_START_EDGE], [0.0]
        for character in characters:
            state = state.next.get(character) or self._step(state, character)
            if is_bpe:
                # Exactly one piece extends a valid path, so the shortest needs no check.
                for piece in state.pieces:
                    if piece.back == -1:
                        break
                    previous_text = best_edges[piece.back].text
                    is_valid = piece.follows.get(previous_text)
                    if (
                        is_valid
                        or is_valid is None
                        and self._may_follow(previous_text, piece)
                    ):
                        break
            else:
                piece = max(
                    state.pieces, key=lambda edge: best_scores[edge.back] + edge.score
                )
                best_scores.append(best_scores[piece.back] + piece.score)
            best_edges.append(piece)
            chars_until_check -= 1
            if not chars_until_check:
                convergence_point = _find_convergence_point(
                    best_edges, len(state.recent)
                )
                chars_until_check = self.window
                yield _path(best_edges, convergence_point)
                del best_edges[:convergence_point], best_scores[:convergence_point]
        yield _path(best_edges, len(best_edges) - 1)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, bounds = array("i"), array("i", [0])
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            for chunk in self.stream(word):
                ids.fromlist(chunk)
            bounds.append(len(ids))
        return arrays.build_list_array(np.asarray(ids), np.asarray(bounds))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids.

        If no piece spans two words, all paths converge at word boundaries, so each word is encoded
        once and cached.
        """
        normalised = pa.array(
            (self._normalize(text.as_py() or "") for text in texts), pa.string()
        )
        data, offsets = arrays.byte_view(normalised)
        is_word_start = np.zeros(len(data), bool)
        if not self._spans_words:
            first, second, third = SPACE_MARKER.encode()
            is_word_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        encoded = self._lexicon.encode(data, offsets, is_word_start)
        return encoded if self._byte_ids else self._fuse_unknown(encoded)

    def _fuse_unknown(self, encoded: pa.ListArray) -> pa.ListArray:
        ids, offsets = arrays.list_view(encoded)
        keep_mask = arrays.mark_run_starts(ids) | (ids != self._unknown_id)
        keep_mask[offsets[offsets < len(ids)]] = True
        return arrays.build_list_array(
            ids[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]
        )

    def decode(self, encoded: pa.ListArray) -> list[str]:
        data, offsets = arrays.byte_view(self._surfaces.take(encoded.flatten()))
        bounds = offsets[
            arrays.lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            part.tobytes().decode(errors="replace")
            for part in np.split(data, bounds[1:-1])
        )
        return [text.removeprefix(" " * self._adds_blank) for text in texts]


def with_piece_ids(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``ids`` (each text's token ids) and ``round_trip`` (true if they decode to it).

    A null or empty text has no ids. Out-of-vocabulary characters use byte fallback if the model
    supports it, and the unknown id otherwise. Ties between paths go to the longer last piece.
    All rows, including duplicates, and all other columns are preserved.
    """
    get_model = broadcast_vocabulary(docs.sparkSession, model_path, PieceModel)
    output_cols = ["ids", "round_trip"]

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in arrays.chunk_slices(arrays.byte_view(texts)[1], CHUNK_BYTES):
                ids = get_model().encode(texts[rows])
                round_trips = pc.equal(
                    pa.array(get_model().decode(ids)), texts[rows].fill_null("")
                )
                yield pa.StructArray.from_arrays([ids, round_trips], output_cols)

    encoded = encode(text_col)
    return docs.withColumns({name: encoded[name] for name in output_cols})


def with_decoded_text(
    encoded: DataFrame, model_path: str, ids: str = "ids", name: str = "text"
) -> DataFrame:
    """Add or replace the column ``name`` with the text decoded from column ``ids``.

    Nulls and control ids decode to an empty string, and invalid UTF-8 bytes to U+FFFD. The result
    matches the original text, except for the model's normalisation and for U+2581, which decodes
    to a space.
    """
    get_model = broadcast_vocabulary(encoded.sparkSession, model_path, PieceModel)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        bounds = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = (
            get_model().decode(id_lists[rows])
            for rows in arrays.chunk_slices(bounds, 2**18)
        )
        return pa.array(chain.from_iterable(texts), pa.string())

    return encoded.withColumn(name, decode(ids))
