import hashlib
import re
from collections import defaultdict

from cabinpulse.llm import queries
from cabinpulse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from cabinpulse.sizing import BROADCAST_BYTES_SETTING
from tests.llm import support
from tests.llm.support import bag, documents, make_edge_case_documents, prose
from tests.support import settings

EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ... "),
    (3, "ONE!"),
    (10, prose(3, 50)),
    (10, prose(3, 50)),
    (9, prose(3, 12)),
    (None, prose(2, 40)),
    (4, "again, again"),
    (5, "😀 x\u2028y"),
]


def normalise_tokens(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", support.ascii_lower(text))
    )


def reference_contamination_report(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = normalise_tokens(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    report = []
    for doc_id, text in rows:
        words = normalise_tokens(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[words[start : start + size]]
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return bag(report)


def benchmark(spark, items):
    return documents(spark, items, "item_id")


def test_sample_data_matches_reference_implementation(spark, medium_data):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, items in reference_contamination_report(
            support.sample(medium_data), support.sample(medium_data, "benchmark")
        )
    ]
    assert bag(
        row[:6] for row in queries.benchmark_contamination(spark, medium_data).collect()
    ) == bag(expected)
    assert any(row[-1] for row in expected)


def test_edge_cases_match_reference_without_shuffle(spark):
    docs = support.with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    )
    result = find_contamination(docs, benchmark(spark, EDGE_CASE_ITEMS))
    assert bag(row[:4] for row in result.collect()) == reference_contamination_report(
        make_edge_case_documents(), EDGE_CASE_ITEMS
    )
    assert not support.has_shuffle(result)


def test_result_is_unchanged_when_benchmark_exceeds_broadcast_limit(spark):
    docs = documents(spark, make_edge_case_documents())
    items = benchmark(spark, EDGE_CASE_ITEMS)
    with settings(spark, {BROADCAST_BYTES_SETTING: 3000}):
        chunked_result = find_contamination(docs, items).collect()
    assert bag(chunked_result) == bag(find_contamination(docs, items).collect())


def test_ngram_shared_by_thousands_of_items(spark):
    rows = [(1, "choose one " * 20_000), (2, "choose")]
    items = [(item_id, "Choose one:") for item_id in range(5000)]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = [(1, 40_000, 40_000, sorted(map(str, range(5000)))), (2, 1, 0, [])]
    assert bag(row[:4] for row in result.collect()) == expected


def test_ignores_hash_collisions_and_cross_document_ngrams(spark):
    docs = documents(
        spark,
        [(1, "eightchrXeightchr"), (2, "red"), (3, "green"), (4, "eightchrYeightchr")],
    ).coalesce(1)
    result = find_contamination(
        docs, benchmark(spark, [(1, "eightchrYeightchr"), (2, "red green")])
    )
    assert {row.doc_id: row.n_hit for row in result.collect()} == {
        1: 0,
        2: 0,
        3: 0,
        4: 1,
    }


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "😀 é: What is\nTHE answer? Then what is the answer"),
        (2, "What is it?"),
        (3, None),
    ]
    docs = support.with_conflicting_columns(documents(spark, rows))
    items = benchmark(spark, [(1, "what is the answer")])
    assert (
        support.assert_columns_preserved(drop_contaminated(docs, items), docs)
        == rows[1:]
    )
    cleaned = support.assert_columns_preserved(
        remove_contaminated_spans(docs, items), docs
    )
    assert cleaned == [(1, "😀 é: ? Then "), *rows[1:]]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, EDGE_CASE_ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert bag(result.collect()) == [(1, 2, 0, [], [])]
