import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from cabinpulse.llm import queries
from cabinpulse.llm.components import EDGE_SCHEMA, connected_components
from cabinpulse.llm.hamming_trie import _task_sized_pairs, find_near_duplicate_edges
from cabinpulse.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
)
from cabinpulse.scratch import staged
from cabinpulse.sizing import ROWS_PER_TASK_SETTING
from tests.llm import support
from tests.llm.support import bag, documents, make_edge_case_documents, prose
from tests.support import settings


def simhash(text):
    words = support.words_of(support.ascii_lower(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def find_component_roots(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def brute_force_roots(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (src, dst)
        for (src, src_bits), (dst, dst_bits) in pairs
        if (src_bits ^ dst_bits).bit_count() <= max_distance
    ]
    return find_component_roots(len(fingerprints), edges)


def expected_groups(rows):
    rows = support.sort_documents(rows)
    fingerprints = [simhash(text) for _, text in rows]
    roots = brute_force_roots(fingerprints, 4)
    return [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def make_clustered_fingerprints(seed, n_clusters, cluster_size, max_flips):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(n_clusters - 2)]]

    def flip_random_bits(centre):
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    return list(
        {
            0,
            1,
            2**63,
            *[
                flip_random_bits(centre)
                for centre in centres
                for _ in range(cluster_size)
            ],
        }
    )


def create_nodes_df(spark, fingerprints):
    return spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "node long, fingerprint long"
    )


def trie_roots(spark, fingerprints, max_distance):
    edges_df = find_near_duplicate_edges(
        create_nodes_df(spark, fingerprints), max_distance, staged
    )
    roots = dict(connected_components(edges_df, staged).collect())
    return [roots.get(node, node) for node in range(len(fingerprints))]


def test_sample_groups_match_brute_force(spark, small_data):
    expected = [
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in expected_groups(support.sample(small_data))
    ]
    assert bag(queries.simhash_groups(spark, small_data).collect()) == bag(expected)
    assert any(doc_id != root for doc_id, _, root in expected)


def test_edge_case_documents(spark):
    groups_df = near_duplicate_groups(
        support.with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    expected = [
        (doc_id, signed(bits), root)
        for doc_id, bits, root in expected_groups(make_edge_case_documents())
    ]
    assert bag(groups_df.collect()) == bag(expected)


def test_tied_fingerprint_bits_resolve_to_zero():
    common_bits = xxhash.xxh64_intdigest(b"a b c d", 42) & xxhash.xxh64_intdigest(
        b"b c d e", 42
    )
    assert compute_fingerprints(pa.array(["A b\tc  d\nE"]), 4).tolist() == [
        signed(common_bits)
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_trie_search_matches_brute_force(spark, max_distance):
    fingerprints = make_clustered_fingerprints(max_distance, 500, 3, max_distance + 1)
    assert trie_roots(spark, fingerprints, max_distance) == brute_force_roots(
        fingerprints, max_distance
    )


def test_splitting_oversized_subtrees_across_tasks_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(1, 2, 300, 6)
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        sizes_df = (
            _task_sized_pairs(create_nodes_df(spark, fingerprints), 4, staged)
            .groupBy("pair")
            .count()
        )
        assert max(row["count"] for row in sizes_df.collect()) <= 100
        assert trie_roots(spark, fingerprints, 4) == brute_force_roots(fingerprints, 4)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, as_if_large):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(699, node) for node in range(500, 699)],
        *[(300, n) for n in range(301, 500)],
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = {
        node: root
        for node, root in enumerate(find_component_roots(700, edges))
        if node != root
    }
    assert bag(connected_components(edges_df, staged).collect()) == bag(
        expected.items()
    )


def test_keeps_one_document_per_group(spark):
    text = prose(7, 3000)
    rows = [
        (5, text + " more"),
        (2, text),
        (2, text),
        (None, text),
        (8, prose(8, 50)),
        (20, None),
        (21, ""),
    ]
    docs_df = support.with_conflicting_columns(documents(spark, rows))
    deduped_rows = support.assert_columns_preserved(
        drop_near_duplicates(docs_df), docs_df
    )
    assert deduped_rows == [(2, text), (8, prose(8, 50)), (20, None)]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
