import hashlib
import random
from itertools import groupby

import pytest

from cabinpulse.llm import queries
from cabinpulse.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import support
from tests.llm.support import bag, documents, make_edge_case_documents, prose


def brute_force_report(rows, size=20):
    seen, report = set(), []
    for doc_id, text in support.sort_documents(rows):
        words = support.words_of(text)
        removed_mask = [False] * len(words)
        for start in range(len(words) - size + 1):
            window = tuple(words[start : start + size])
            if window in seen:
                removed_mask[start : start + size] = [True] * size
            seen.add(window)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        report.append(
            (
                doc_id,
                len(words),
                sum(removed_mask),
                [(span[0], span[-1] + 1) for span in spans],
                kept_text,
            )
        )
    return bag(report)


def collect_dedup_report(docs_df, size=20):
    rows = remove_repeated_passages(docs_df, size).collect()
    return bag((*row[:3], list(map(tuple, row.removed)), row.kept_text) for row in rows)


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_sample_matches_brute_force(spark, medium_data):
    report = brute_force_report(support.sample(medium_data))
    expected = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in report
    ]
    assert bag(
        row[:4] for row in queries.repeated_passages(spark, medium_data).collect()
    ) == bag(expected)


def test_detects_minimum_length_passage_at_every_offset_pair(spark):
    rows = []
    for case in range(13 * 13):
        for length in (19, 20):
            passage = " ".join(f"w{case}-{length}-{i}" for i in range(length))
            for offset in divmod(case, 13):
                rows.append((len(rows), f"own{len(rows)} " * offset + passage))
    actual = collect_dedup_report(documents(spark, rows))
    assert (
        actual == brute_force_report(rows)
        and sum(row[2] for row in actual) == 20 * 13 * 13
    )


@pytest.mark.parametrize("size", [1, 9, 12, 20, 50])
def test_removes_duplicate_passages_within_and_across_documents(spark, size):
    rng = random.Random(size)
    phrases = [prose(seed, rng.randint(1, size + 5)) for seed in range(6)]
    rows = [
        (doc_id, "\n".join(rng.choices(phrases, k=rng.randint(0, 9))))
        for doc_id in range(60)
    ]
    assert collect_dedup_report(documents(spark, rows), size) == brute_force_report(
        rows, size
    )


def test_edge_case_documents(spark, both_plans):
    docs_df = support.with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    )
    assert collect_dedup_report(docs_df) == brute_force_report(
        make_edge_case_documents()
    )


def test_empty_table(spark):
    assert collect_dedup_report(documents(spark, [])) == []
