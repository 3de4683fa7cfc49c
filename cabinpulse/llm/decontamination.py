"""Detect and remove benchmark passages in training documents.

The benchmark's normalised word windows (n-grams) are broadcast as a hash set. Each document is scanned with
a sliding window, and every hash match is verified against the actual words. The corpus is never shuffled.

A benchmark too large for one broadcast is split into broadcast-sized blocks, and the corpus is scanned
once per block.
"""

import math
from collections.abc import Callable, Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    substr,
    when,
    xxhash64,
    zip_with,
)

from cabinpulse.llm.documents import restore_columns, alias_passthrough_columns
from cabinpulse.llm.expressions import ascii_lower, let, evaluate_once, word_windows
from cabinpulse.llm.words import SPACE, Words, slices_by_size, make_translation_table
from cabinpulse.scratch import staged, staging
from cabinpulse.session import ship_package
from cabinpulse.sizing import max_broadcast_bytes, collect_single_record

# After lower-casing A-Z, a word is a run of digits, letters a-z and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALISED = make_translation_table(
    [code for code in range(128) if not chr(code).isalnum()], lower_case=True
)

_SPAN = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_FINDINGS_SCHEMA = (
    "struct<n_words long, item_ids array<string>,"
    " spans array<struct<first_word long, end_word long, start long, end long>>>"
)
_BYTES_PER_WINDOW = 48
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. ``n_hit`` counts the document's words covered by a matching
    window. ``item_ids`` lists the matched items as sorted strings. ``spans`` are the contiguous ranges of
    matched words, as word indices and code point offsets, with exclusive ends.

    Null text has no words in either table. Duplicate documents each get a row, and duplicate items
    count once. An item with a null id still matches but is not listed. Other columns are ignored, and
    text is never truncated. An empty corpus returns no rows, and an empty benchmark yields no matches.
    """
    findings = _with_findings(
        docs.select("doc_id", "text"), benchmark, window_words
    ).select("doc_id", "findings.*")
    n_hit = expr(
        "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word) AS n_hit"
    )
    return findings.select("doc_id", "n_words", n_hit, "item_ids", "spans")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    return restore_columns(
        _with_findings(docs, benchmark, window_words).filter(
            F.size("findings.spans") == 0
        ),
        docs,
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each text, preserving all rows and columns."""
    spans = col("findings.spans")
    starts = array_prepend(spans["end"].cast("array<int>"), 0)
    ends = array_append(spans["start"].cast("array<int>"), F.length("text"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substr("text", start + 1, end - start)
    )
    clean_text = when(F.size(spans) > 0, array_join(clean_segments, ""))
    return restore_columns(
        _with_findings(docs, benchmark, window_words).withColumn(
            "cut", evaluate_once(clean_text)
        ),
        docs,
        col("cut"),
    )


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    df = alias_passthrough_columns(docs).withColumn(
        "findings", lit(None).cast(_FINDINGS_SCHEMA)
    )
    broadcast_windows = None
    for block in _window_blocks(benchmark, window_words):
        if broadcast_windows:
            df = staged(df)
            broadcast_windows.unpersist()
        broadcast_windows = spark.sparkContext.broadcast(_WindowSet(block))
        df = df.withColumn(
            "findings", _make_scan_udf(broadcast_windows)("text", "findings")
        )
    return df


def _window_blocks(benchmark: DataFrame, window_words: int) -> Iterator[pa.Table]:
    """Estimate the size of the distinct ``(window, item_id)`` pairs and collect them in broadcast-sized blocks."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = benchmark.sparkSession
    words = regexp_extract_all(ascii_lower(col("text")), lit(_WORD), 0)
    window_col = explode(let(words, partial(word_windows, size=window_words)))
    windows = benchmark.select(
        col("item_id").cast("string"), window_col.alias("window")
    )
    with staging(spark) as stage:
        windows = stage(windows.filter("window != ''").distinct())
        size = F.sum(
            octet_length(concat_ws("", "window", "item_id")) + _BYTES_PER_WINDOW
        ).alias("n_bytes")
        n_bytes = collect_single_record(windows.select(size))["n_bytes"] or 1
        n_blocks = math.ceil(n_bytes / max(max_broadcast_bytes(spark), 1 << 10))
        for block in range(n_blocks):
            yield windows.filter(
                pmod(xxhash64("window", "item_id"), lit(n_blocks)) == block
            ).toArrow()


def _window_hashes(words: Words, lengths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``lengths`` with the hashes of the windows of that length, indexed by starting word.

    Only a word's size and its first and last eight bytes are hashed. Collisions are safe because matches are verified.
    """
    uint64_view = np.ndarray(len(words.data), "<u8", words.data + bytes(8), strides=1)
    starts = words.offsets[:-1]
    sizes = np.diff(words.offsets) - 1
    unused_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    prefixes = uint64_view[starts] << unused_bits >> unused_bits
    suffixes = uint64_view[starts + np.maximum(sizes - 8, 0)] << unused_bits
    word_hashes = (
        prefixes * _MULTIPLIER + suffixes + sizes.astype(np.uint64)
    ) * _MULTIPLIER
    word_hashes ^= word_hashes >> 32
    hashes = np.zeros_like(word_hashes)
    for length in range(1, max(lengths, default=0) + 1):
        last_word_hashes = word_hashes[length - 1 :]
        hashes = (hashes[: len(last_word_hashes)] + last_word_hashes) * _MULTIPLIER
        if length in lengths:
            yield length, hashes


class _WindowSet:
    """One block of benchmark windows, sorted by hash, with a lookup table of hash prefixes as a prefilter."""

    def __init__(self, pairs: pa.Table):
        block = pairs.group_by("window").aggregate([("item_id", "list")])
        words = Words.of(block["window"].combine_chunks(), _NORMALISED)
        self._lengths = set(words.counts.tolist())
        hashes = np.zeros(block.num_rows, np.uint64)
        for length, hashes_by_start in _window_hashes(words, self._lengths):
            hashes[words.counts == length] = hashes_by_start[
                words.firsts[:-1][words.counts == length]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._windows = block["window"].take(order).cast(pa.binary())
        self._item_ids = block["item_id_list"].take(order)
        n_bits = block.num_rows.bit_length() + 4
        self._shift = 64 - n_bits
        self._occupied = np.zeros(1 << n_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, first word, end word, window index) per verified match. Word indices are per text."""
        for length, hashes in _window_hashes(words, self._lengths):
            starts = np.flatnonzero(self._occupied[hashes >> self._shift])
            low, high = (
                np.searchsorted(self._hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(words.firsts, starts, "right") - 1
            is_hit = (low < high) & (starts + length <= words.firsts[text_indices + 1])
            hits = np.column_stack(
                [text_indices, starts - words.firsts[text_indices], low, high]
            )[is_hit].tolist()
            for (text_index, first_word, begin, end), window in zip(
                hits, words.windows(starts[is_hit], length)
            ):
                matches = (
                    i for i in range(begin, end) if self._windows[i].as_py() == window
                )
                yield from (
                    (text_index, first_word, first_word + length, i) for i in matches
                )

    def items_with(self, indices: Collection[int]) -> list[str]:
        """Return the distinct ids of the items that contain any of the windows at ``indices``."""
        return (
            pc.list_flatten(self._item_ids.take(list(indices)))
            .unique()
            .drop_null()
            .to_pylist()
            if indices
            else []
        )


def _make_scan_udf(windows: Broadcast[_WindowSet]) -> Callable[..., Column]:
    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array, previous: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _scan(texts[part], previous[part], windows.value)
                for part in slices_by_size(texts)
            ]
        )

    return scan


def _scan(texts: pa.Array, previous: pa.Array, windows: _WindowSet) -> pa.StructArray:
    """Merge one block's matches into the findings from previous blocks."""
    words = Words.of(texts, _NORMALISED)
    findings = [row or {"item_ids": [], "spans": []} for row in previous.to_pylist()]
    word_ranges = [
        [(span["first_word"], span["end_word"]) for span in row["spans"]]
        for row in findings
    ]
    matches = [set() for _ in findings]
    for text_index, first, end, window_index in windows.occurrences(words):
        matches[text_index].add(window_index)
        word_ranges[text_index].append((first, end))
    spans = [
        _spans(text.as_buffer().to_pybytes(), ranges) if ranges else []
        for text, ranges in zip(texts, word_ranges)
    ]
    item_ids = [
        sorted({*row["item_ids"], *windows.items_with(indices)})
        for row, indices in zip(findings, matches)
    ]
    columns = [
        pa.array(words.counts),
        pa.array(item_ids, pa.list_(pa.string())),
        pa.array(spans, pa.list_(_SPAN)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "item_ids", "spans"])


def _spans(
    text: bytes, ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their code point offsets in the text."""
    merged = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    content = np.frombuffer(text.translate(_NORMALISED), np.uint8)
    # Drop UTF-8 continuation bytes so that offsets count code points.
    in_word = content[content & 0xC0 != 0x80] != SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return [
        (first, end, boundaries[2 * first], boundaries[2 * end - 1])
        for first, end in merged
    ]
