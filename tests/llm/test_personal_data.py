"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re

from cabinpulse.llm import queries
from cabinpulse.llm.personal_data import (
    BootstrapParams,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import support
from tests.llm.support import bag, documents, make_edge_case_documents


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_base_spans(spans_df):
    return bag(
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "identifier"])
        for row in spans_df.collect()
    )


def detect_identifiers(spark, texts, **options):
    rows = find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }


def test_sample_base_spans_match_regex_reference(spark, medium_data):
    report_df = queries.personal_data_spans(spark, medium_data)
    texts = dict(support.sample(medium_data))
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        texts
    ) and not support.has_python_operator(report_df)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert re.search("[0-9]", texts[row.doc_id]) or not row.spans


def test_overlapping_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"..@@ -+_(😀\n",
        "a",
        "b.c",
        "1.",
        "255",
        "256.",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+44 20 7946 0",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(1500)]
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    assert collect_base_spans(find_personal_data(documents(spark, rows))) == bag(
        expected
    )
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_edge_case_documents_and_long_repetitive_texts(spark):
    long_texts = [
        "a" * 300_000 + " 1",
        "1 " * 100_000,
        "7" * 300_000,
        "1." * 3 + "9" * 30,
        "+1" * 50_000,
        "12-" * 50_000,
    ]
    clean_rows = [
        *make_edge_case_documents(),
        *enumerate(long_texts),
        (69, "12 " * 100_000 + "12x"),
    ]
    pii_rows = [
        (None, "é a@b.co"),
        (70, "a@b" + ".c" * 50_000),
        (71, "x@y.zz " * 3000),
        (71, "x@y.zz " * 3000),
    ]
    spans_df = find_personal_data(
        support.with_conflicting_columns(documents(spark, clean_rows + pii_rows))
    )
    assert collect_base_spans(spans_df) == bag(
        [(doc_id, []) for doc_id, _ in clean_rows]
        + [(doc_id, reference_spans(text)) for doc_id, text in pii_rows]
    )


def test_bootstrapping_uses_discovered_identifiers_as_seeds(spark, both_plans):
    handles = [f"user_{i}77" for i in range(30)]
    texts = [
        *[f"Please reach me at person{i}@example.org today." for i in range(600)],
        *[f"You can reach me at {handle} any time." for handle in handles],
        *[f"Account holder: {handle}" for handle in handles],
        "Account holder: (555) 010-4477",
        *[f"The model XR-{i}000 is cheap." for i in range(20)],
        "The model person1@example.org is cheap.",
        "Never reach me at 4111111111111112 or reach me at 300.1.2.3",
    ]
    assert detect_identifiers(
        spark, texts, bootstrapping=BootstrapParams(n_passes=1)
    ) == set(handles)
    assert detect_identifiers(spark, texts) == {*handles, "(555) 010-4477"}


def test_bootstrapping_converges_on_chained_patterns(spark):
    contexts = ["Ask", "Call", "Ping", "Text", "Write"]
    handles = [f"handle{i}" for i in range(len(contexts))]
    texts = []
    for i, context in enumerate(contexts):
        # Ten emails outweigh one unknown handle but not two, so each context is learned only after the previous one.
        texts += [f"{context} person{person_id}@example.org" for person_id in range(10)]
        texts += [f"{context} {handle}" for handle in handles[max(i - 1, 0) : i + 1]]
    assert detect_identifiers(
        spark, texts, bootstrapping=BootstrapParams(n_passes=3)
    ) == set(handles[:3])
    assert detect_identifiers(spark, texts) == set(handles)


def test_learns_patterns_from_supplied_seeds_but_not_from_one_repeated_value(spark):
    texts = [f"Patient number AB{i}1234 was seen." for i in range(10)]
    texts += ["Sold by a@example.org"] * 50 + ["Sold by shop2024"]
    seeds_df = spark.createDataFrame(
        [*[(f"ab{i}1234",) for i in range(9)], (None,)], "value string"
    )
    assert detect_identifiers(spark, texts, seeds=seeds_df) == {
        f"AB{i}1234" for i in range(10)
    }


def generate_fake_keys(prefix, alphabet, length, n_keys):
    rng = random.Random(prefix + alphabet)
    return [
        f"{prefix}{''.join(rng.choices(alphabet, k=length))}7" for _ in range(n_keys)
    ]


def surround_with_rare_words(values):
    return [
        f"{support.prose(2 * i, 3)} {value} {support.prose(2 * i + 1, 3)}"
        for i, value in enumerate(values)
    ]


def test_learns_format_of_keys_detected_by_context(spark, both_plans):
    keys = generate_fake_keys("ZQKY", "ABCDXYZ234", 15, 60)
    serials = generate_fake_keys("SN", "ABCDXYZ234", 11, 20)
    texts = [
        *[f"Signed in as person{i}@example.org today." for i in range(400)],
        *[f"Signed in as {key} today." for key in keys[:12]],
        *surround_with_rare_words(keys[12:] + serials),
    ]
    assert detect_identifiers(spark, texts) == set(keys)


def test_learns_format_of_assigned_secrets_unless_checksums_share_it(spark):
    hashes = generate_fake_keys("", "0123456789abcdef", 39, 41)
    tokens = hashes[:10]
    checksums = hashes[10:40]
    unlabeled = hashes[40:]
    assignments = (
        'token = "{}"',
        "PASSWORD={}",
        '{{"api_key": "{}"}}',
        "?access_token={}&page=2",
        "secret: {}",
    ) * 2
    texts = [
        *map(str.format, assignments, tokens),
        *surround_with_rare_words(unlabeled),
        "token: 2024-01-15, password: unknown",
    ]
    assert detect_identifiers(spark, texts) == {*tokens, *unlabeled}
    assert detect_identifiers(
        spark, texts + [f"Fixed in commit {checksum} today." for checksum in checksums]
    ) == set(tokens)


def test_assigned_secret_containing_card_number_is_fully_redacted(spark):
    rows = [
        (1, "token=ab4111111111111111cd end"),
        (2, "token=ab4111111111111112cd end"),
    ]
    redacted = redact_personal_data(documents(spark, rows)).collect()
    assert [row.text for row in redacted] == ["token=<identifier> end"] * 2


def test_redaction(spark):
    rows = [
        (1, "😀 a@b.co, 10.0.0.1 and +1 10.20.30.40 9 end"),
        (2, "Nothing here."),
        (3, None),
    ]
    docs_df = support.with_conflicting_columns(documents(spark, rows))
    expected = [(1, "😀 <email>, <ip> and <phone> end"), *rows[1:]]
    assert (
        support.assert_columns_preserved(redact_personal_data(docs_df), docs_df)
        == expected
    )


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
