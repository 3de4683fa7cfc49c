from pyspark.sql.functions import col, count_if

from cabinpulse.llm.bloom import BlockedBloomFilter
from cabinpulse.llm.url_filter import Rule, classify_urls, filter_allowed_pages
from cabinpulse.llm.urls import canonical_url
from tests.llm import support
from tests.llm.support import bag

RULES = [
    Rule("allow", "org"),
    Rule("block", "a.org", "/es/"),
    Rule("allow", "x.a.org", "/e"),
]


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string")


def test_url_canonicalization(spark):
    expected = {
        "HTTPS://me@WWW.A.example:443//x/./y/?b=2&utm_source=z&a=1&#top": "a.example/x/y?a=1&b=2",
        "http://a.example./x/index.html?ref=1": "a.example/x",
        "http://a.example:8080/X": "a.example:8080/X",
        "http://a.example?to=http://b.example/": "a.example?to=http://b.example/",
        "http://a.example/": "a.example",
        "file:///x": None,
        "a.example/x": None,
        None: None,
    }
    assert (
        dict(
            pages(spark, enumerate(expected))
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, both_plans):
    values_df = spark.range(60_000).withColumn("value", col("id").cast("string"))
    probed_df = BlockedBloomFilter.of(values_df.filter("id < 10000"), "value").probe(
        values_df, "value", "id"
    )
    hit_counts = dict(
        probed_df.groupBy(col("id") < 10_000).agg(count_if("may_be_listed")).collect()
    )
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 150


def test_exact_join_removes_false_positives_and_preserves_hot_key_rows(
    spark, both_plans
):
    rows = [(i, f"https://a.example/{i if i % 3 else 0}#x") for i in range(3000)]
    blocklist_df = pages(
        spark, [(None, f"http://www.a.example/{i}/") for i in [0, *range(0, 3000, 2)]]
    )
    classified_df = classify_urls(pages(spark, rows), blocklist_df, bits_per_url=1)
    expected = [(i, "allow" if i % 2 and i % 3 else "block") for i in range(3000)]
    assert bag(classified_df.select("page_id", "verdict").collect()) == bag(
        expected
    ) and not support.has_python_operator(classified_df)


def test_rule_matching_and_edge_case_urls(spark):
    long_path = "/" + "x/" * 50_000
    cases = [
        (1, "http://A.ORG/es/1?q=/", "a.org", "/es/1", "a.org/es/", "block"),
        (1, "http://A.ORG/es/1?q=/", "a.org", "/es/1", "a.org/es/", "block"),
        (2, "http://ba.org/es/", "ba.org", "/es/", "org/", "allow"),
        (3, "http://x.a.org/es/", "x.a.org", "/es/", "a.org/es/", "block"),
        (4, "http://listed.org/", "listed.org", "/", "org/", "allow"),
        (5, "http://listed.org#/", "listed.org", "", None, "block"),
        (6, "://É.NET\n" + long_path, "É.net\n", long_path, None, "allow"),
        (None, None, "", "", None, "allow"),
        (7, "a.org/es/", "", "", None, "allow"),
        (8, "", "", "", None, "allow"),
    ]
    pages_df = support.with_conflicting_columns(
        pages(spark, [case[:2] for case in cases])
    )
    blocklist_df = pages(
        spark, [(1, "https://listed.org"), (2, None), (3, ""), (4, "a.org/es/")]
    )
    assert bag(
        row[:5] for row in classify_urls(pages_df, blocklist_df, RULES).collect()
    ) == bag((c[0], *c[2:]) for c in cases)
    allowed_rows = [row for row in pages_df.collect() if row.page_id not in (1, 3, 5)]
    assert bag(filter_allowed_pages(pages_df, blocklist_df, RULES).collect()) == bag(
        allowed_rows
    )


def test_empty_tables(spark):
    single_page_df = pages(spark, [(1, "http://a.example/")])
    empty_df = pages(spark, [])
    assert classify_urls(empty_df, single_page_df, RULES).collect() == []
    assert [
        row.verdict for row in classify_urls(single_page_df, empty_df).collect()
    ] == ["allow"]
