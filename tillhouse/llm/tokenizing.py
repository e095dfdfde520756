"""Encode full texts as token ids using a ``tokenizers`` vocabulary."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_bounds, from_blobs, slice_hashes, to_blobs

#: Tokenizer file in ``$TOKENIZER_DIR`` to use when no path is given.
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

#: Data type of the ids packed in a binary ``token_ids`` column.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_SLOT_BITS = 22
_WORDS_PER_CALL = 1 << 10

# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file from the driver to the executors. Its size depends only on the vocabulary."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


def _word_boundary_mask(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag each space or newline before a word in the same text. Byte-level pre-tokenization always splits there."""
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero((content[:-1] == 0x20) | (content[:-1] == 0x0A))
    is_boundary[spaces] = _IS_WORD_START[content[spaces + 1]]
    is_boundary[bounds - 1] = False
    return is_boundary


class Encoder:
    """Tokenizer wrapper that produces the same ids as encoding full texts. Special tokens are treated as plain text.

    Plain byte-level BPE never merges across word boundaries, so for those tokenizers each distinct word is encoded
    once and its ids are cached, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        config = json.loads(definition)
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        self._by_words = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
            and np.count_nonzero(self._token_bytes == 1) == 256
            and not any(
                map(
                    config["model"].get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
        )
        self._forget()

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, appending ``end_id`` to each. Return the concatenated ids and per-text bounds."""
        if self._by_words:
            ids, bounds = self._encode_by_words(texts)
            # The worker process outlives its task, and Arrow would otherwise retain freed buffers through later stages.
            pa.default_memory_pool().release_unused()
        else:
            parts = [self._encode_whole(text) for text in texts]
            ids = np.concatenate(parts)
            bounds = lengths_to_bounds([len(part) for part in parts])
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_whole(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_by_words(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        content = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = lengths_to_bounds([len(text) for text in texts])
        is_boundary = _word_boundary_mask(content, text_bounds)
        is_boundary[text_bounds] = True
        before_punctuation = np.flatnonzero(
            (content[1:] == ord(".")) | (content[1:] == ord(","))
        )
        is_boundary[before_punctuation[_IS_LETTER[content[before_punctuation]]] + 1] = (
            True
        )
        split_points = np.flatnonzero(is_boundary)
        words = to_blobs(content, split_points).dictionary_encode()
        ids, word_bounds = from_blobs(
            self._recall(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_bounds[split_points.searchsorted(text_bounds)]

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([b""])
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the ids of distinct words in a direct-mapped hash cache, encoding and caching any misses."""
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        content, bounds = from_blobs(words, np.uint8)
        slots = (
            slice_hashes(content.tobytes(), bounds[:-1], np.diff(bounds))
            >> 64 - _SLOT_BITS
        )
        cache_idx = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_idx), words))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.take(misses))]
        )
        self._slots[slots[misses]] = cache_idx[misses] = len(self._words) + np.arange(
            len(misses)
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._word_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, joining whitespace-prefixed ones into one text and splitting its ids by token byte length."""
        content, bounds = from_blobs(words, np.uint8)
        can_concat = _word_boundary_mask(content, bounds)[bounds]
        can_concat[::_WORDS_PER_CALL] = False
        parts = [
            self._encode_whole(content[start:end].tobytes())
            for start, end in pairwise(bounds[~can_concat])
        ]
        ids = np.concatenate([np.empty(0, ID_TYPE), *parts])
        return to_blobs(
            ids, lengths_to_bounds(self._token_bytes[ids]).searchsorted(bounds)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)
