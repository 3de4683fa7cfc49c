"""Pack a corpus into sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Planning uses only the chunk length histogram, which has at most ``max_length`` rows regardless of corpus
size. The plan maps each pattern (a list of chunk lengths) to the number of sequences that use it. The
n-th chunk of a given length is then assigned to the n-th slot of that length.

Some lengths pack poorly: two 600-token chunks cannot share a 1,024-token sequence. If padding exceeds the
limit, the least-filled sequences are dropped and their chunks are split across the largest remaining gaps.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from cabinpulse.llm.documents import with_document_key
from cabinpulse.llm.tokens import (
    BATCH_BYTES,
    encodable_text,
    encoder_for,
    broadcast_tokenizer,
)
from cabinpulse.llm.words import split_batches
from cabinpulse.scratch import staged
from cabinpulse.session import ship_package
from cabinpulse.sizing import (
    broadcast_if_small,
    collect_at_most,
    create_local_dataframe,
)

Pattern = tuple[int, ...]

_CHUNK_SCHEMA = (
    "key long, doc_id long, start long, length long, doc_tokens long, ids binary"
)
# Chunks of the same length, concatenated in rank order, form a token stream. A slot distributes a range
# of that stream across consecutive sequences, ``width`` tokens per sequence.
_SLOT_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in (
            "length",
            "first_token",
            "end_token",
            "width",
            "first_sequence",
            "first_offset",
        )
    ]
)
_ID_TYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``max_length`` tokens.

    Each chunk has its document's ``key``, ``doc_id`` and ``doc_tokens``, its own ``start`` and ``length``,
    its token ``ids`` as little-endian uint32 values, and their ``ids_crc32`` checksum. Null or empty text
    produces only ``end_id``. Duplicate rows and rows with a null ID are treated as separate documents,
    identified by ``key``. Other columns are ignored, and empty input produces no chunks.
    """
    return _build_chunks(
        with_document_key(docs.select("doc_id", "text")),
        tokenizer_file,
        max_length,
        end_id,
    )


def assign_chunks(
    chunks: DataFrame, max_length: int = 1024, max_padding: float = 0.01
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both starting at 0 and leaving no gaps.

    Total padding may exceed the ``max_padding`` fraction by less than one sequence. Chunks are split
    only as needed to meet that limit, so ``max_padding=1`` keeps them all intact.

    Assignment depends only on ``key``, ``start`` and ``length``, so it is independent of partitioning.
    Chunks of equal length are assigned in hash order, which also mixes the sources.
    """
    assigned_chunks, _ = _place(chunks, max_length, max_padding)
    return assigned_chunks


def plan_packing(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return the result of ``chunk_documents`` and ``assign_chunks`` without storing or returning ``ids``.

    Edge cases are handled identically. Documents whose chunks are split during packing are tokenized
    again to compute the fragment checksums.
    """
    texts = with_document_key(docs.select("doc_id", "text"))
    chunk_texts = partial(
        _build_chunks,
        tokenizer_file=tokenizer_file,
        max_length=max_length,
        end_id=end_id,
    )
    assigned_chunks, has_overflow = _place(
        chunk_texts(texts).withColumn("ids", lit(None).cast("binary")),
        max_length,
        max_padding,
    )
    if not has_overflow:
        return assigned_chunks.drop("ids")
    plan = staged(assigned_chunks.drop("ids"))
    fragments = plan.filter("ids_crc32 IS NULL").withColumn(
        "number", floor(col("start") / max_length)
    )
    retokenized = chunk_texts(
        texts.join(broadcast_if_small(fragments.select("key")), "key", "semi")
    )
    retokenized = retokenized.select(
        "key", floor(col("start") / max_length).alias("number"), "ids"
    )
    checksum = crc32(_slice_ids(col("start") % max_length, col("length")))
    fragments = fragments.join(retokenized.hint("merge"), ["key", "number"]).withColumn(
        "ids_crc32", checksum
    )
    return plan.filter("ids_crc32 IS NOT NULL").union(fragments.select(*plan.columns))


def assemble_sequences(
    assigned_chunks: DataFrame, max_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids`` and ``ids``.

    Sequences are padded to ``max_length`` unless their token count is already a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_ids = rpad(
        ids,
        (padded_length * _ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, _ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        padded_ids.alias("ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> Counter[Pattern]:
    """Return the number of sequences to fill with each pattern of chunk lengths.

    Chunks are placed longest first into the shortest packs that have room. If none has room, the
    minimum number of packs needed for the remaining chunks of that length is created. Each length
    creates at most one pattern and splits at most one, so there are at most 2 * ``max_length``
    patterns, each with fewer than sqrt(2 * ``max_length``) distinct lengths.
    """
    if not all(0 < length <= max_length for length in histogram):
        raise ValueError(f"Piece lengths must be from 1 to {max_length}")
    packs: list[tuple[int, Pattern, int]] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if packs and packs[0][0] + length <= max_length:
                pack_length, pattern, count = heapq.heappop(packs)
            else:
                pack_length = 0
                pattern = ()
                count = -(-n_remaining // (max_length // length))
            n_assigned = min(count, n_remaining)
            heapq.heappush(
                packs, (pack_length + length, (*pattern, length), n_assigned)
            )
            if n_assigned < count:
                heapq.heappush(packs, (pack_length, pattern, count - n_assigned))
            n_remaining -= n_assigned
    patterns = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        patterns[pattern] += count
    return patterns


def _build_chunks(
    texts: DataFrame, tokenizer_file: str | None, max_length: int, end_id: int
) -> DataFrame:
    spark = texts.sparkSession
    ship_package(spark)
    chunk_fn = partial(
        _chunk_batches,
        tokenizer=broadcast_tokenizer(spark, tokenizer_file),
        max_length=max_length,
        end_id=end_id,
    )
    chunks = texts.select(
        "key", col("doc_id").cast("long"), encodable_text()
    ).mapInArrow(chunk_fn, _CHUNK_SCHEMA)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _place(
    chunks: DataFrame, max_length: int, max_padding: float
) -> tuple[DataFrame, bool]:
    """Return the assigned chunks and whether any overflow chunks were redistributed into gaps."""
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must be from 0 to 1")
    staged_chunks = staged(chunks)
    counts = collect_at_most(
        staged_chunks.groupBy("length").count(), max_length, "different piece lengths"
    )
    histogram = dict(zip(counts["length"].to_pylist(), counts["count"].to_pylist()))
    patterns, overflow = _drop_underfilled_sequences(
        shortest_pack_first(histogram, max_length), max_length, max_padding
    )
    # The bound on slot rows depends only on max_length, not on corpus size; see shortest_pack_first.
    slots = create_local_dataframe(
        chunks.sparkSession, _slots(patterns, overflow, max_length), _SLOT_SCHEMA
    )
    return _assign_to_slots(_rank_by_length(staged_chunks, histogram), slots), bool(
        overflow
    )


def _drop_underfilled_sequences(
    patterns: Mapping[Pattern, int], max_length: int, max_padding: float
) -> tuple[dict[Pattern, int], Counter[int]]:
    """Retain as many sequences as ``max_padding`` allows, fullest first.

    Return the retained pattern counts and the length histogram of overflow chunks from dropped sequences.
    """
    n_tokens = sum(sum(pattern) * count for pattern, count in patterns.items())
    sequence_budget = math.ceil(
        n_tokens / max(max_length * (1 - Fraction(max_padding)), 1)
    )
    retained, overflow = {}, Counter()
    for pattern in sorted(patterns, key=sum, reverse=True):
        if n_retained := min(patterns[pattern], sequence_budget):
            retained[pattern] = n_retained
            sequence_budget -= n_retained
        for length in pattern:
            overflow[length] += patterns[pattern] - n_retained
    return retained, +overflow


def _slots(
    patterns: Mapping[Pattern, int], overflow: Mapping[int, int], max_length: int
) -> Iterator[dict[str, int]]:
    """Yield a slot per pattern and distinct length, then slots for ``overflow`` chunks in the last patterns' gaps."""
    tokens_assigned, first_sequence, gaps = Counter(), 0, []

    def allocate_slot(
        length: int, width: int, first_sequence: int, n_sequences: int, offset: int
    ) -> dict[str, int]:
        first_token = tokens_assigned[length]
        tokens_assigned[length] += width * n_sequences
        return dict(
            zip(
                _SLOT_SCHEMA.names,
                (
                    length,
                    first_token,
                    tokens_assigned[length],
                    width,
                    first_sequence,
                    offset,
                ),
            )
        )

    for pattern, n_sequences in patterns.items():
        offset = 0
        for length, group in groupby(pattern):
            width = sum(group)
            yield allocate_slot(length, width, first_sequence, n_sequences, offset)
            offset += width
        gaps.append((first_sequence, n_sequences, offset))
        first_sequence += n_sequences

    for length, n_chunks in overflow.items():
        tokens_remaining = length * n_chunks
        while tokens_remaining:
            first_sequence, n_sequences, offset = gaps.pop()
            width = min(max_length - offset, tokens_remaining)
            n_filled = min(n_sequences, tokens_remaining // width)
            yield allocate_slot(length, width, first_sequence, n_filled, offset)
            tokens_remaining -= width * n_filled
            if n_filled < n_sequences:
                gaps.append((first_sequence + n_filled, n_sequences - n_filled, offset))
            if offset + width < max_length:
                gaps.append((first_sequence, n_filled, offset + width))


def _assign_to_slots(ranked_chunks: DataFrame, slots: DataFrame) -> DataFrame:
    """Join chunks to slots, returning one row for each sequence that a chunk spans."""
    joined_df = ranked_chunks.withColumn("token", col("rank") * col("length")).join(
        broadcast(slots), "length"
    )
    fragments = (
        joined_df.filter("token < end_token AND token + length > first_token")
        .selectExpr(
            "*",
            "token - first_token AS origin",
            "least(token + length, end_token) - first_token AS stop",
        )
        .selectExpr(
            "*",
            "explode(sequence(greatest(origin, 0) DIV width, (stop - 1) DIV width)) AS number",
        )
        .selectExpr("*", "greatest(origin, number * width) AS first")
        .selectExpr(
            "piece.*",
            "first_sequence + number AS sequence_id",
            "first_offset + first % width AS offset",
            "first - origin AS n_skipped",
            "least(stop, (number + 1) * width) - first AS n_ids",
        )
    )
    ids = _slice_ids(col("n_skipped"), col("n_ids"))
    checksum = when(col("n_ids") < col("length"), crc32(ids)).otherwise(
        col("ids_crc32")
    )
    fragment_cols = {
        "start": col("start") + col("n_skipped"),
        "length": col("n_ids"),
        "ids": ids,
        "ids_crc32": checksum,
    }
    return fragments.withColumns(fragment_cols).drop("n_skipped", "n_ids")


def _slice_ids(offset: Column, n_ids: Column) -> Column:
    return substring("ids", _ID_TYPE.itemsize * offset + 1, _ID_TYPE.itemsize * n_ids)


def _rank_by_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each chunk as a ``piece`` struct with its ``length`` and zero-based ``rank`` within that length.

    Lengths can be heavily skewed, so each is salted into groups of about sqrt(total chunks) rows. This
    bounds the partition size of both the window within a group and the window over a length's groups.
    """
    group_size = math.isqrt(sum(histogram.values())) + 1
    n_groups = [
        histogram.get(length, 0) // group_size + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    salt = pmod(
        xxhash64("key", "start"),
        lit(np.array(n_groups, np.int64))[col("length").cast("int")],
    )
    salted_chunks = chunks.select(
        struct("*").alias("piece"), "length", salt.alias("group")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_counts = salted_chunks.groupBy("length", "group").count()
    group_offsets = group_counts.select(
        "length", "group", (running_count - col("count")).alias("n_before")
    )
    row_num = row_number().over(
        Window.partitionBy("length", "group").orderBy("piece.key", "piece.start")
    )
    return salted_chunks.join(group_offsets, ["length", "group"]).withColumn(
        "rank", col("n_before") + row_num - 1
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast[str],
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        chunks = encoder_for(tokenizer.value).cut(batch["text"], max_length, end_id)
        byte_offsets = (chunks.offsets * _ID_TYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(chunks.ids.astype(_ID_TYPE)),
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(chunks.document),
                "doc_id": batch["doc_id"].take(chunks.document),
                "start": chunks.start,
                "length": chunks.length,
                "doc_tokens": chunks.doc_tokens,
                "ids": pa.Array.from_buffers(pa.binary(), len(chunks.start), buffers),
            }
        )
