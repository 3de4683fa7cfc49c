import re
from collections import Counter

from pyspark.sql.functions import avg, col

from cabinpulse.llm import queries
from cabinpulse.llm.quality import (
    first_violated_rule,
    filter_by_quality,
    quality_report,
)
from cabinpulse.sources.tables import read_table
from tests.llm import support
from tests.llm.support import bag, documents, make_edge_case_documents, prose

# The low-quality lines are synthetic.
LINE_CASES = {
    "A plain sentence about nothing much.": None,
    'She asked: "Is that all?"': None,
    "Yes!": None,
    "これは文です。": None,
    "It was very, very cold, and NASA said so at 5% odds.": None,
    "The long report ends properly and is then signed. Kim": None,
    " \t": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "Read more...": "navigation",
    "12 comments": "navigation",
    "© 2020 Example. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "buy### now$$$ cheap*** offer%%% today.": "symbols",
    "THIS WHOLE LINE IS SHOUTED AT THE READER.": "capitals",
    "spam spam spam spam spam eggs eggs eggs eggs end.": "stutter",
    "a heading or a list of keywords without an end": "punctuation",
}


def reference_quality_metrics(rows):
    report = []
    for doc_id, text in rows:
        words = support.words_of(text)
        lines = [line for line in (text or "").split("\n") if support.words_of(line)]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        dup_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
        failed = len(words) < 20 or 100 * len(dup_positions) > 30 * len(words)
        n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
            lines
        ) - len(set(lines))
        report.append(
            (
                doc_id,
                len(words),
                sum(map(len, words)),
                n_symbols,
                n_dup_lines,
                len(dup_positions),
                failed,
            )
        )
    return bag(report)


def test_sample_metrics_match_reference(spark, medium_data):
    rows = queries.quality_verdicts(spark, medium_data).collect()
    assert bag(row[:7] for row in rows) == reference_quality_metrics(
        support.sample(medium_data)
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_verdicts_match_quality_labels(spark, medium_data):
    labeled_df = queries.quality_verdicts(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_each_line_rule(spark):
    lines_df = documents(spark, enumerate(LINE_CASES))
    assert (
        dict(lines_df.select("text", first_violated_rule(col("text"))).collect())
        == LINE_CASES
    )


def test_edge_cases_match_reference_without_python_operators_or_shuffle(spark):
    report_df = quality_report(
        support.with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert bag(row[:7] for row in report_df.collect()) == reference_quality_metrics(
        make_edge_case_documents()
    )
    assert not support.has_python_operator(report_df) and not support.has_shuffle(
        report_df
    )


def test_very_long_document(spark):
    rows = [(1, prose(1, 400_000) + " " + prose(1, 50))]
    assert bag(
        row[:7] for row in quality_report(documents(spark, rows)).collect()
    ) == reference_quality_metrics(rows)


def test_removes_failing_lines_and_drops_documents_over_removal_threshold(spark):
    body = prose(1, 80)[:299] + "."
    rows = [
        (1, f"Read more\n{body}\n\n{'x' * 191}"),
        (2, f"{body}\n{'x' * 201}"),
        (3, None),
        (4, prose(2, 19)),
    ]
    docs_df = support.with_conflicting_columns(
        documents(spark, [*rows, (None, prose(2, 20))])
    )
    assert support.assert_columns_preserved(filter_by_quality(docs_df), docs_df) == [
        (1, body + "\n"),
        (None, prose(2, 20)),
    ]
    [row] = quality_report(docs_df).filter("doc_id = 1").collect()
    assert (
        bag(row.removed_lines) == [(0, "navigation"), (3, "punctuation")]
        and row.removed_share == 0.4
    )


def test_empty_table(spark):
    assert (
        quality_report(documents(spark, [])).collect()
        == filter_by_quality(documents(spark, [])).collect()
        == []
    )
