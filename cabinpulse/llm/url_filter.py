"""URL-based page filtering, using only DataFrame functions.

A small set of hand-written host and path rules takes precedence. All other pages are checked against a
blocklist of any size: a Bloom filter of its canonical URLs rules out nearly all of them, and only the
candidate matches are joined with the blocklist itself to remove false positives.
"""

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when, xxhash64

from cabinpulse.functions.columns import named
from cabinpulse.llm.bloom import BlockedBloomFilter
from cabinpulse.llm.expressions import evaluate_once
from cabinpulse.llm.urls import canonical_url, extract_host, extract_path
from cabinpulse.operators.joins import salted_join
from cabinpulse.scratch import staged


class Rule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[Rule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    The longest matching rule determines the verdict, and block rules win ties. If no rule matches, a page
    is blocked when it is ``listed``, meaning the ``url`` column of ``blocklist`` contains a URL with the
    same canonical form. ``bits_per_url`` sizes the Bloom filter and does not affect the result.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. In the blocklist, such URLs
    and duplicates are ignored. Duplicate pages and null ids are preserved. Other columns are ignored and
    URLs are not truncated. Empty input returns no rows, and an empty blocklist marks no page as listed.
    """
    classified = _judged(pages.select("page_id", "url"), blocklist, rules, bits_per_url)
    return classified.select(
        "page.page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def filter_allowed_pages(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[Rule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, keeping all their columns."""
    return (
        _judged(pages, blocklist, rules, bits_per_url)
        .filter("verdict = 'allow'")
        .select("page.*")
    )


def _judged(
    pages: DataFrame, blocklist: DataFrame, rules: Iterable[Rule], bits_per_url: float
) -> DataFrame:
    url = col("url")
    blocked_urls = staged(
        blocklist.select(evaluate_once(canonical_url(url)).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    parsed = pages.select(
        struct(*map(named, pages.columns)).alias("page"),
        xxhash64("page_id", url).alias("spread"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        evaluate_once(canonical_url(url)).alias("canonical_url"),
    )
    probed = BlockedBloomFilter.of(blocked_urls, "canonical_url", bits_per_url).probe(
        parsed, "canonical_url", "spread"
    )
    lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined = salted_join(
        probed.filter("may_be_listed"), lookup, ["canonical_url"], "spread"
    )
    flagged = joined.unionByName(
        probed.filter("NOT may_be_listed"), allowMissingColumns=True
    ).fillna({"listed": False})
    rule = _longest_matching_rule(rules)
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    return flagged.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], blocklist_verdict)}
    )


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    ):
        matches = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        cases.append(
            when(
                matches,
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name string, verdict string>"))
