"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple, TypeVar
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm import arrays
from orderloom.llm.executors import ship_library

T = TypeVar("T")

# Size limits for the text a task encodes per batch and for its word cache.
CHUNK_BYTES = 2**23
LEXICON_BYTES = 2**26
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 128


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class CachedWordEncoder:
    """Encodes texts word by word, with a cache that is cleared once it exceeds ``LEXICON_BYTES``."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        # Avoid a reference cycle so that the owner and its cache are freed together immediately.
        self._encode_words = WeakMethod(encode_words)
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids. No token may span a boundary in ``is_word_start``."""
        is_word_start[offsets[offsets < len(data)]] = True
        word_offsets = arrays.group_offsets(is_word_start)
        words = arrays.build_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return arrays.build_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > LEXICON_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_words()(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


def _mark_spaces_before_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a non-whitespace character in the same text."""
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    mask = data == ord(" ")
    mask[offsets[offsets > 0] - 1] = False
    space_positions = np.flatnonzero(mask)
    mask[space_positions] = is_non_whitespace.take(data[1:].take(space_positions))
    return mask


class Encoder:
    """A tokenizer that adds no special tokens and treats any in the input as ordinary text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._lexicon = CachedWordEncoder(self._encode_words)
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        # The plain ByteLevel pre-tokenizer always starts a token at the space before a word.
        self._splits_at_blanks = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(
                map(config["model"].get, ("dropout", "end_of_word_suffix", "unk_token"))
            )
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``eos_id`` to each text."""
        data, offsets = arrays.byte_view(texts)
        if self._splits_at_blanks:
            is_word_start = _mark_spaces_before_words(data, offsets)
            ids, offsets = arrays.list_view(
                self._lexicon.encode(data, offsets, is_word_start)
            )
        else:
            ids, offsets = self._encode_each(data, offsets)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = arrays.build_binary_array(data, offsets).cast(pa.string())
        ids, lengths = [np.empty(0, np.int32)], []
        for rows in arrays.chunk_slices(offsets, 2**15):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.int32,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), arrays.lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words in concatenated runs, then split the ids by byte offset."""
        data, offsets = arrays.byte_view(words)
        is_run_start = ~_mark_spaces_before_words(data, offsets)[offsets[:-1]]
        is_run_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(data, offsets[arrays.group_offsets(is_run_start)])
        token_offsets = arrays.lengths_to_offsets(self._token_bytes.take(ids))
        return arrays.build_list_array(ids, np.searchsorted(token_offsets, offsets))


class _LoadOnUnpickle(NamedTuple):
    """Wraps file content so that unpickling it on a worker returns the loaded vocabulary."""

    load: Callable[[bytes], object]
    content: bytes

    def __reduce__(self) -> tuple:
        return self.load, (self.content,)


def broadcast_vocabulary(
    spark: SparkSession, path: str, load: Callable[[bytes], T] = Encoder
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a function that tasks call to get the loaded object.

    The file only needs to exist on the driver. Each worker loads it once and releases it when it
    moves on to another job.
    """
    ship_library(spark)
    broadcast = spark.sparkContext.broadcast(
        _LoadOnUnpickle(load, Path(path).read_bytes())
    )
    return lambda: broadcast.value
