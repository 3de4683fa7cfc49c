import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabinpulse.llm import queries
from cabinpulse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks,
    plan_packing,
    shortest_pack_first,
)
from cabinpulse.llm.token_matrices import (
    best_fit_decreasing,
    load_matrices,
    pack_token_ids,
    write_matrices,
)
from cabinpulse.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm import support
from tests.llm.support import bag, documents, make_edge_case_documents

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.1aé語😀",
    "  ",
    "'s",
    "the",
    " the",
    "<|endoftext|>",
    "<|",
]


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file().read_text())


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_distinct_words_matches_reference_tokenizer(encoder, ids_of, texts):
    chunks = encoder.cut(pa.array(["skipped", *texts])[1:], 7, 0)
    assert chunks.ids.tolist() == [
        token_id for text in texts for token_id in ids_of(text)
    ]
    assert np.bincount(chunks.document, chunks.length).tolist() == [
        len(ids_of(text)) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Two  Words\nand MORE"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert Encoder(path.read_text()).cut(pa.array([text, ""]), 8, 9).ids.tolist() == [
        *expected,
        9,
        9,
    ]


def reference_bin_packing(lengths, capacity, select_bin):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[select_bin(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@given(data=st.data(), capacity=st.integers(1, 40))
def test_best_fit_decreasing_matches_reference(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=60))
    )
    sequence_ids, _ = best_fit_decreasing(lengths, capacity)
    assert sorted(np.bincount(sequence_ids, lengths)) == reference_bin_packing(
        lengths, capacity, max
    )


@given(lengths=st.sets(st.integers(1, 100)))
def test_shortest_pack_first_matches_reference(lengths):
    patterns = shortest_pack_first(dict.fromkeys(lengths, 1), 100)
    assert sorted(map(sum, patterns.elements())) == reference_bin_packing(
        lengths, 100, min
    )


@given(histogram=st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packing_covers_histogram_with_bounded_pattern_count(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern, count in patterns.items():
        packed_counts.update(
            {length: n * count for length, n in Counter(pattern).items()}
        )
    assert (
        packed_counts == Counter(histogram)
        and all(sum(pattern) <= 32 for pattern in patterns)
        and len(patterns) <= 64
    )


def test_packs_multiple_short_chunks_per_sequence():
    assert shortest_pack_first({100: 1000}, 1024) == {(100,) * 10: 100}


def unpack_sequences(sequences, max_length):
    chunks = []
    for row in sequences:
        ids = np.frombuffer(row.input_ids, "<u2")
        positions = np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == max_length
        assert row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == row.n_tokens
        assert not ids[row.n_tokens :].any() and not positions[row.n_tokens :].any()
        for doc_id, doc_start, start, end in zip(
            row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            chunks.append((doc_id, doc_start, tuple(ids[start:end].tolist())))
    return bag(chunks)


def reference_chunks(rows, encode, size):
    encoded = [(doc_id, encode(text)) for doc_id, text in rows]
    return [
        (doc_id, i, tuple(ids[i : i + size]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), size)
    ]


def test_token_matrices_round_trip_all_documents(spark, medium_data, ids_of, tmp_path):
    rows = queries.token_matrices(
        spark, medium_data, str(tmp_path / "packed")
    ).collect()
    assert unpack_sequences(rows, 1024) == bag(
        reference_chunks(support.sample(medium_data), ids_of, 1024)
    )
    assert (
        len({row.sequence_id for row in rows})
        == len(rows)
        < 1.03 * sum(row.n_tokens for row in rows) / 1024
    )
    shards = [
        load_matrices(str(path)) for path in (tmp_path / "packed").glob("*.parquet")
    ]
    assert sorted(
        zlib.crc32(row) for shard in shards for row in shard.input_ids
    ) == sorted(row.ids_crc32 for row in rows)
    assert all(
        shard.input_ids.shape
        == shard.position_ids.shape
        == (len(shard.cu_seqlens), 1024)
        for shard in shards
    )


def test_token_matrices_handle_edge_case_documents(spark, ids_of):
    sequences_df = pack_token_ids(
        support.with_conflicting_columns(documents(spark, make_edge_case_documents())),
        max_length=100,
    )
    assert unpack_sequences(sequences_df.collect(), 100) == bag(
        reference_chunks(make_edge_case_documents(), ids_of, 100)
    )


def validate_packing_plan(chunks, rows, encode):
    """Assert that the plan places every chunk with no gaps, and return its sequence count."""
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), len(doc_tokens))
        for row in rows
        for doc_tokens in [encode(row[1])]
        for doc_id, start, ids in reference_chunks([row], lambda _: doc_tokens, 1024)
    ]
    assert bag(chunk[:5] for chunk in chunks) == bag(expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 1024 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def test_sample_plan_is_complete_with_low_padding(spark, medium_data, ids_of):
    chunks = queries.packed_chunks(spark, medium_data).collect()
    assert 1024 * validate_packing_plan(
        chunks, support.sample(medium_data), ids_of
    ) < 1.01 * sum(chunk.length for chunk in chunks)


def test_plan_with_edge_cases_and_skewed_lengths_is_independent_of_partitioning(
    spark, ids_of, both_plans
):
    rows = [
        *make_edge_case_documents(),
        *[(doc_id, "the same few words") for doc_id in range(600)],
    ]
    docs_df = support.with_conflicting_columns(documents(spark, rows))
    chunks = queries.packing_plan(docs_df).collect()
    validate_packing_plan(chunks, rows, ids_of)
    assert bag(chunks) == bag(queries.packing_plan(docs_df.repartition(3)).collect())


@pytest.mark.parametrize(
    ("sizes", "max_length", "max_padding"),
    [((599,), 1024, 0.01), ((2, 519, 700, 1800), 1024, 0.01), ((8, 9, 12), 16, 0)],
)
def test_splits_chunks_to_stay_within_max_padding(
    spark, ids_of, sizes, max_length, max_padding
):
    rng = np.random.default_rng(0)
    texts = dict(
        enumerate(" ".join(rng.choice(list("abcdefgh"), size)) for size in sizes * 61)
    )
    docs_df = documents(spark, texts.items()).coalesce(2)
    assigned_df = assign_chunks(
        chunk_documents(docs_df, max_length=max_length), max_length, max_padding
    )
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(assigned_df, max_length).collect()
    }
    plan = plan_packing(
        docs_df, max_length=max_length, max_padding=max_padding
    ).collect()
    reconstructed = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: chunk.start):
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (chunk.start, chunk.ids_crc32) == (
            len(reconstructed[chunk.doc_id]),
            zlib.crc32(ids),
        ) and chunk.length > 0
        reconstructed[chunk.doc_id] += ids.tolist()
    assert reconstructed == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    assert (len(sequences) - 1) * max_length * (1 - max_padding) < sum(
        chunk.length for chunk in plan
    )


def test_does_not_split_chunks_when_padding_is_unlimited(spark):
    chunks_df = chunk_documents(
        documents(spark, enumerate(["a b c d e"] * 20)), max_length=10
    )
    assigned_df = assign_chunks(chunks_df, max_length=10, max_padding=1).select(
        "sequence_id", "length"
    )
    assert sorted(assigned_df.collect()) == [
        (sequence_id, 6) for sequence_id in range(20)
    ]


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, ids_of):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g h i"), (3, "z")]
    assigned_df = assign_chunks(
        chunk_documents(documents(spark, rows), max_length=11), max_length=11
    )
    sequences = {
        tuple(row.doc_ids): row.ids
        for row in assemble_sequences(assigned_df, 11, pad_id=7).collect()
    }
    expected = {
        (1, 3): [*ids_of(rows[0][1]), *ids_of("z"), 7],
        (2,): [*ids_of(rows[1][1]), 7],
    }
    assert {
        doc_ids: np.frombuffer(ids, "<u4").tolist()
        for doc_ids, ids in sequences.items()
    } == expected
    [unpadded] = assemble_sequences(
        assigned_df.filter("doc_id = 1"), 11, pad_id=7
    ).collect()
    assert (
        np.frombuffer(unpadded.ids, "<u4").tolist() == ids_of(rows[0][1])
        and unpadded.n_tokens == 8
    )


def test_empty_table(spark, tmp_path):
    assert queries.packing_plan(documents(spark, [])).collect() == []
    assert (
        write_matrices(
            pack_token_ids(documents(spark, [])), str(tmp_path / "packed")
        ).collect()
        == []
    )
    assert all(
        load_matrices(str(path)).input_ids.size == 0
        for path in (tmp_path / "packed").glob("*.parquet")
    )
