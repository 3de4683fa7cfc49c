"""Training-ready matrices of token ids, packed by best-fit decreasing (Ding et al., 2024).

Each task packs its documents in shards of a few million tokens, so token ids are never shuffled. A
shard holds thousands of documents, enough to leave almost no padding.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from cabinpulse.llm.tokens import (
    BATCH_BYTES,
    TokenChunks,
    encodable_text,
    encoder_for,
    broadcast_tokenizer,
)
from cabinpulse.llm.words import flat_bytes, split_batches
from cabinpulse.session import ship_package

_SEQUENCE_SCHEMA = (
    "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>,"
    " n_tokens int"
)
_POSITION_TYPE = np.dtype("<u2")


class TokenMatrices(NamedTuple):
    """Packed sequences loaded for training, with one row per sequence."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def pack_token_ids(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences of ``max_length`` tokens.

    Only documents longer than a sequence are split, and no tokens are dropped. Each output row contains:

    - ``sequence_id``: unique, but not consecutive;
    - ``input_ids``: one row of the token id matrix, as little-endian uint16 (uint32 for larger
      vocabularies); ``n_tokens`` ids are followed by ``pad_id`` padding;
    - ``position_ids``: 16-bit positions that restart from 0 in each segment and are 0 in the padding;
    - ``cu_seqlens``: cumulative segment lengths starting at 0, as expected by variable-length attention;
    - ``doc_ids`` and ``doc_starts``: each segment's source document and its token offset in that document.

    A null or empty text yields only ``end_id``. Duplicate rows and null ids are packed like any other, and
    chunks of equal length are packed in row order. Other columns are ignored, and empty input returns
    no sequences. Which documents share a sequence depends on how the input is partitioned.
    """
    if not 0 < max_length <= np.iinfo(_POSITION_TYPE).max + 1:
        raise ValueError("max_length must be from 1 to 65536")
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    pack = partial(
        _pack_shards,
        tokenizer=tokenizer,
        max_length=max_length,
        end_id=end_id,
        pad_id=pad_id,
    )
    sequences = docs.select(col("doc_id").cast("long"), encodable_text()).mapInArrow(
        pack, _SEQUENCE_SCHEMA
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_matrices(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory, and return a DataFrame that reads them back.

    Spark's commit protocol ensures that task retries leave no duplicate or partial files.
    """
    sequences.write.option("parquet.enable.dictionary", "false").parquet(output_dir)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(output_dir)


def load_matrices(path: str) -> TokenMatrices:
    """Load one Parquet file of packed sequences in a training process, without Spark."""
    table = pq.read_table(path, columns=list(TokenMatrices._fields))
    if not table.num_rows:
        return TokenMatrices(
            np.zeros((0, 0), _POSITION_TYPE), np.zeros((0, 0), _POSITION_TYPE), []
        )
    ids, positions = (
        flat_bytes(table[name].combine_chunks())[0]
        for name in ("input_ids", "position_ids")
    )
    positions = positions.view(_POSITION_TYPE).reshape(table.num_rows, -1)
    ids = ids.view(f"<u{ids.size // positions.size}").reshape(positions.shape)
    return TokenMatrices(ids, positions, table["cu_seqlens"].to_pylist())


class _CapacityTree:
    """Open sequences bucketed by remaining capacity, indexed by a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._n_leaves)
        self._with_room = [[] for _ in range(capacity)]

    def add(self, sequence: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence)
        self._set(remaining, remaining)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return it with its remaining capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        remaining = node - self._n_leaves
        sequence = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set(remaining, 0)
        return sequence, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._n_leaves + remaining
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack chunks, longest first, into the tightest-fitting sequence. Return each chunk's sequence and offset."""
    tree, n_sequences = _CapacityTree(capacity), 0
    placements = np.zeros((len(lengths), 2), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(order.tolist(), lengths[order].tolist()):
        sequence, remaining = tree.pop_tightest(length) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence + 1)
        placements[chunk_index] = sequence, capacity - remaining
        tree.add(sequence, remaining - length)
    return placements[:, 0], placements[:, 1]


def _pack_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast[str],
    max_length: int,
    end_id: int,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    for shard in split_batches(batches, BATCH_BYTES):
        chunks = encoder_for(tokenizer.value).cut(shard["text"], max_length, end_id)
        yield _as_sequences(chunks, shard["doc_id"], max_length, pad_id)


def _as_sequences(
    chunks: TokenChunks, doc_ids: pa.Array, max_length: int, pad_id: int
) -> pa.RecordBatch:
    sequence, offset = best_fit_decreasing(chunks.length, max_length)
    end = offset + chunks.length
    ids = np.full((sequence.max() + 1, max_length), pad_id, chunks.ids.dtype)
    positions = np.zeros(ids.shape, _POSITION_TYPE)
    position_range = np.arange(max_length, dtype=_POSITION_TYPE)
    for row, start, stop, source_offset in zip(
        sequence.tolist(), offset.tolist(), end.tolist(), chunks.offsets.tolist()
    ):
        ids[row, start:stop] = chunks.ids[source_offset : source_offset + stop - start]
        positions[row, start:stop] = position_range[: stop - start]

    order = np.lexsort((offset, sequence))
    list_offsets = np.searchsorted(sequence[order], np.arange(len(ids) + 1))
    cu_seqlens = np.insert(end[order], list_offsets[:-1], 0).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": _rows_as_bytes(ids),
            "position_ids": _rows_as_bytes(positions),
            "cu_seqlens": pa.ListArray.from_arrays(
                list_offsets + np.arange(len(list_offsets)), cu_seqlens
            ),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, doc_ids.take(chunks.document[order])
            ),
            "doc_starts": pa.ListArray.from_arrays(list_offsets, chunks.start[order]),
            "n_tokens": end[order][list_offsets[1:] - 1].astype(np.int32),
        }
    )


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    rows = pa.Array.from_buffers(
        pa.binary(matrix.strides[0]), len(matrix), [None, pa.py_buffer(matrix)]
    )
    return rows.cast(pa.binary())
