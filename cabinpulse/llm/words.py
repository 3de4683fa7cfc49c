"""Flat word-array representation of texts, for operators that process Arrow batches."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabinpulse.llm.documents import WHITE_SPACE

SPACE = ord(" ")

# A task's intermediate arrays use about 30 times as much memory as the text being processed.
_BATCH_BYTES = 2 << 20


def make_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = SPACE
    return bytes(table.lower() if lower_case else table)


PRESERVE_CASE = make_translation_table(WHITE_SPACE.encode(), lower_case=False)
LOWER_CASE = make_translation_table(WHITE_SPACE.encode(), lower_case=True)


class Words(NamedTuple):
    """The words of several texts in one buffer, each followed by one space and indexed across all texts."""

    data: bytes
    offsets: np.ndarray  # Start offset of each word in data, followed by len(data).
    firsts: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count.

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split ``texts`` on the bytes that ``translation_table`` maps to spaces. Null texts have no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, text_offsets = flat_bytes(terminated)
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        in_word = data != SPACE
        prev_in_word = np.roll(in_word, 1)
        first_word_indices = np.searchsorted(
            np.flatnonzero(in_word & ~prev_in_word), text_offsets
        )
        data = data[in_word | prev_in_word]
        return cls(
            data.tobytes(),
            np.append(0, np.flatnonzero(data == SPACE) + 1),
            first_word_indices,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's text index, position in that text, and number of remaining words including itself."""
        text_index, position = group_positions(self.counts)
        return text_index, position, self.counts[text_index] - position

    def windows(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Return the space-joined n-grams of ``lengths`` words that begin at each of ``starts``."""
        byte_starts = self.offsets[starts]
        byte_ends = np.maximum(self.offsets[starts + lengths] - 1, byte_starts)
        return map(
            self.data.__getitem__, map(slice, byte_starts.tolist(), byte_ends.tolist())
        )

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.firsts))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an array that contains no nulls."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, for consecutive groups of ``counts`` items."""
    group_index = np.repeat(np.arange(len(counts)), counts)
    return (
        group_index,
        np.arange(len(group_index)) - (np.cumsum(counts) - counts)[group_index],
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slices_by_size(texts: pa.Array, max_bytes: int = _BATCH_BYTES) -> list[slice]:
    """Split an array into evenly sized slices of up to about ``max_bytes``. A single text is never split."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    if not len(cumulative_bytes):
        return []
    split_points = np.linspace(
        0, cumulative_bytes[-1], math.ceil(cumulative_bytes[-1] / max_bytes) + 1
    )[1:-1]
    boundaries = sorted(
        {
            0,
            *np.searchsorted(cumulative_bytes, split_points).tolist(),
            len(cumulative_bytes),
        }
    )
    return [slice(start, end) for start, end in pairwise(boundaries)]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], max_bytes):
            yield batch[row_slice]
