"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences cover every residue. For any two
occurrences of a window, some common shift of less than one period therefore moves both starts to cover
positions. It is enough to hash a shorter n-gram (an anchor) at those positions: duplicates always share one.

Shared anchors are then extended to the windows that contain them, which are grouped by a 128-bit
hash to find their first occurrence. Both steps are aggregations, so a passage that appears in a third of
the corpus costs no more than any other, and no pairs of occurrences are generated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, min_by, struct

from cabinpulse.llm.documents import with_document_key
from cabinpulse.llm.words import PRESERVE_CASE, Words, coverage_mask, split_batches
from cabinpulse.scratch import staged
from cabinpulse.session import ship_package

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors match by chance so often that most of a corpus would have to be extended.
_MIN_ANCHOR_WORDS = 8

_REPORT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, kept_text string"


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window that already occurred in the same or an earlier document.

    Windows are compared on the input text. Returns one row per document with ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` word index ranges (end exclusive), and ``kept_text``: the remaining words
    joined by single spaces.

    Null and blank texts have no words, and nothing is removed from a text shorter than a window. Of two
    identical rows the second is the duplicate, and null ids sort last. Other columns are ignored, texts are
    not truncated, and empty input returns an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    ship_package(docs.sparkSession)
    valid_periods = [
        period
        for period in DIFFERENCE_COVERS
        if window_words - period + 1 >= _MIN_ANCHOR_WORDS
    ]
    search = _DuplicateSearch(window_words, max(valid_periods, default=1))
    texts = with_document_key(docs.select("doc_id", "text")).select(
        "key", col("doc_id").cast("long"), "text"
    )

    anchors = texts.mapInArrow(search.anchors, "anchor long, key long, start int")
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("n"), *[F.max(c).alias(c) for c in ("key", "start")]
    )
    texts = texts.join(
        _encode_position_bitmaps(anchor_counts.filter("n = 1"), "lone_anchors"),
        "key",
        "left",
    )

    windows = texts.mapInArrow(
        search.extensions, "low long, high long, key long, start int"
    )
    first_occurrences = windows.groupBy("low", "high").agg(
        F.min("key").alias("key"), min_by("start", "key").alias("start")
    )
    return texts.join(
        _encode_position_bitmaps(first_occurrences, "first_windows"), "key", "left"
    ).mapInArrow(search.removals, _REPORT_SCHEMA)


def _encode_position_bitmaps(occurrences: DataFrame, output_col: str) -> DataFrame:
    """Encode word positions as one bitmap per document, in 64-bit blocks."""
    positions = occurrences.selectExpr("key", "start").repartition("key")
    blocks = positions.groupBy("key", expr("start DIV 64 AS block")).agg(
        expr("bit_or(shiftleft(1L, start)) AS bits")
    )
    return staged(
        blocks.groupBy("key").agg(
            collect_list(struct("block", "bits")).alias(output_col)
        )
    )


def _decode_position_bitmaps(words: Words, bitmaps: pa.ListArray) -> np.ndarray:
    """Decode bitmaps from ``_encode_position_bitmaps`` into word indices within the batch."""
    blocks = bitmaps.flatten()
    n_blocks = pc.list_value_length(bitmaps).fill_null(0).to_numpy()
    block_starts = (
        np.repeat(words.firsts[:-1], n_blocks) + 64 * blocks.field("block").to_numpy()
    )
    set_bits = np.flatnonzero(
        np.unpackbits(blocks.field("bits").to_numpy().view(np.uint8), bitorder="little")
    )
    return block_starts[set_bits // 64] + set_bits % 64


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three ``mapInArrow`` passes over the texts: hash anchors, extend them to windows and remove duplicates."""

    window_words: int
    period: int

    @property
    def anchor_words(self) -> int:
        return self.window_words - self.period + 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], PRESERVE_CASE)
            text_index, position, n_remaining = words.places()
            starts = np.flatnonzero(self._is_anchor(position, n_remaining))
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words.windows(starts, self.anchor_words)),
                np.uint64,
            )
            location_cols = {
                "key": batch["key"].take(text_index[starts]),
                "start": position[starts].astype(np.int32),
            }
            yield pa.record_batch({"anchor": hashes.view(np.int64), **location_cols})

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the first occurrence per document of each window that contains a shared anchor."""
        for batch in split_batches(batches):
            words = Words.of(batch["text"], PRESERVE_CASE)
            text_index, position, n_remaining = words.places()
            starts = np.flatnonzero(
                self._holds_shared_anchor(
                    words, batch["lone_anchors"], position, n_remaining
                )
            )
            digests = b"".join(
                map(xxhash.xxh3_128_digest, words.windows(starts, self.window_words))
            )
            low, high = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            location_cols = {
                "key": batch["key"].take(text_index[starts]),
                "start": position[starts].astype(np.int32),
            }
            windows = pa.table({"low": low, "high": high, **location_cols}).group_by(
                ["low", "high", "key"], use_threads=False
            )
            yield from windows.aggregate([("start", "min")]).rename_columns(
                {"start_min": "start"}
            ).to_batches()

    def removals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], PRESERVE_CASE)
            _, position, n_remaining = words.places()
            is_duplicate = self._holds_shared_anchor(
                words, batch["lone_anchors"], position, n_remaining
            )
            is_duplicate[_decode_position_bitmaps(words, batch["first_windows"])] = (
                False
            )
            starts = np.flatnonzero(is_duplicate)
            removal_mask = coverage_mask(
                starts, starts + self.window_words, len(position)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_removed": words.per_text(removal_mask),
                    "removed": _flagged_ranges(
                        words, removal_mask, position, n_remaining
                    ),
                    "kept_text": _join_kept_words(words, ~removal_mask),
                }
            )

    def _is_anchor(self, position: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return in_cover[position % self.period] & (n_remaining >= self.anchor_words)

    def _holds_shared_anchor(
        self,
        words: Words,
        unique_anchors: pa.ListArray,
        position: np.ndarray,
        n_remaining: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the words that start a window containing an anchor that occurs more than once."""
        is_shared = self._is_anchor(position, n_remaining)
        is_shared[_decode_position_bitmaps(words, unique_anchors)] = False
        shared_starts = np.flatnonzero(is_shared)
        lookback = np.minimum(position[shared_starts], self.period - 1)
        return coverage_mask(
            shared_starts - lookback, shared_starts + 1, len(position)
        ) & (n_remaining >= self.window_words)


def _flagged_ranges(
    words: Words, mask: np.ndarray, position: np.ndarray, n_remaining: np.ndarray
) -> pa.ListArray:
    """Return each text's contiguous ranges of words selected by ``mask``."""
    first_indices = np.flatnonzero(mask & ((position == 0) | ~np.roll(mask, 1)))
    last_indices = np.flatnonzero(mask & ((n_remaining == 1) | ~np.roll(mask, -1)))
    ranges = pa.StructArray.from_arrays(
        [position[first_indices], position[last_indices] + 1], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, words.firsts), ranges
    )


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild each text from the words selected by ``keep_mask``, separated by spaces."""
    sizes = np.diff(words.offsets)
    data = np.frombuffer(words.data, np.uint8)[np.repeat(keep_mask, sizes)].tobytes()
    filtered = Words(
        data,
        np.append(0, np.cumsum(sizes[keep_mask])),
        np.append(0, np.cumsum(words.per_text(keep_mask))),
    )
    return pa.array(
        list(filtered.windows(filtered.firsts[:-1], filtered.counts)), pa.binary()
    ).view(pa.string())
