"""Batch tokenization of texts, and splitting of documents into chunks that fit a maximum sequence length."""

import json
import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from cabinpulse.llm.documents import text_or_empty
from cabinpulse.llm.words import SPACE, flat_bytes, group_positions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct word in a batch is encoded once, so larger batches cost less per word.
BATCH_BYTES = 16 << 20

_WORDS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` file, by default the one in ``$TOKENIZER_DIR``. Its size is independent of the data."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def encodable_text() -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


class TokenChunks(NamedTuple):
    """A batch of documents split every ``max_length`` token ids. All fields except ``ids`` are indexed by chunk."""

    ids: np.ndarray  # Concatenated token ids of all chunks.
    offsets: np.ndarray  # Start offset of each chunk in ids, followed by len(ids).
    document: np.ndarray
    start: np.ndarray  # Token offset of the chunk within its document.
    doc_tokens: np.ndarray

    @property
    def length(self) -> np.ndarray:
        return np.diff(self.offsets)


class Encoder:
    """A tokenizer that encodes full texts without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _never_merges_across_words(json.loads(definition))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")

    def cut(self, texts: pa.Array, max_length: int, end_id: int) -> TokenChunks:
        """Encode non-null texts, append ``end_id`` to each, and chunk them. Every token is in exactly one chunk."""
        ids, doc_offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode(texts)
        )
        doc_tokens = np.diff(doc_offsets).astype(np.int64) + 1
        doc_index, chunk_index = group_positions(-(-doc_tokens // max_length))
        start = chunk_index * max_length
        offsets = np.append(
            0, np.cumsum(np.minimum(doc_tokens[doc_index] - start, max_length))
        )
        return TokenChunks(
            np.insert(ids, doc_offsets[1:], end_id),
            offsets,
            doc_index,
            start,
            doc_tokens[doc_index],
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = [
            np.array(
                self._tokenizer.encode_batch_fast(
                    [text.as_py()], add_special_tokens=False
                )[0].ids,
                self.id_type,
            )
            for text in texts
        ]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``_encode``, but encode each distinct word only once."""
        data, text_offsets = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, self.id_type), text_offsets
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = _texts_between(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. To save calls, words are concatenated where that cannot change their ids."""
        data, byte_offsets = flat_bytes(words)
        is_boundary = ~_word_ends(data)[byte_offsets]
        is_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode(_texts_between(data, byte_offsets[is_boundary]))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return an encoder that is cached per Python worker and reused across tasks."""
    return Encoder(definition)


def _never_merges_across_words(definition: dict) -> bool:
    """Check for plain byte-level BPE, where tokens have one character per byte and never cross a word boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    has_plain_added_tokens = all(
        all("!" <= char <= "~" for char in token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in definition.get("added_tokens", [])
    )
    modifies_input = definition.get("normalizer") or pre_tokenizer.get(
        "add_prefix_space"
    )
    return (
        is_byte_level and is_plain_bpe and has_plain_added_tokens and not modifies_input
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the offsets in ``0..len(data)`` where a space or line feed follows a known non-whitespace character."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = ((data[1:] == SPACE) | (data[1:] == ord("\n"))) & (
        data[:-1] > SPACE
    )
    # In UTF-8, all non-ASCII whitespace has the lead byte 0xC2 or 0xE1-0xE3.
    is_word_end[2:-1] &= data[:-2] != 0xC2
    is_word_end[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_word_end


def _texts_between(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
