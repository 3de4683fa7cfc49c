"""PII detection by bootstrapping from seed entities, using only DataFrame functions.

Email addresses, IP addresses, card numbers and phone numbers are detected by format and serve as the
seeds. The words around each identifier-like token in the corpus are its context patterns, which yields a
bipartite graph of patterns and instances. A pattern's confidence depends on how many of its instances are
known PII, and a high-confidence pattern in turn labels its other instances (after Brin, 1998, and Agichtein
and Gravano, 2000). For example, "reach me at _" detects a local phone number, and the next pass learns from
the other contexts in which that number appears.

Secret keys (long, machine-generated alphanumeric strings) often appear without informative context.
Their shape is used as a second type of pattern (after Collins and Singer, 1999): shapes are learned from
the keys detected by context, and then used to detect the remaining keys.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cabinpulse.llm.documents import with_document_key, restore_columns
from cabinpulse.llm.expressions import let, evaluate_once, total
from cabinpulse.operators.joins import salted_join
from cabinpulse.scratch import Stage, staged, staging

_CONTEXT_CHARS = 60

_KEY = r"^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[\w-]{12,}+\z"
_KEY_PREFIX_CHARS = 4
_KEY_ALPHABETS = ("[a-f]", "[g-z]", "[A-Z]", "[_-]")

# Credential field names used in configs, URLs and messages. A secret key assigned to one of them is a seed.
_CREDENTIAL_NAMES = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "(?:api|access|private|secret)[ _-]?key",
)
_ASSIGNMENT = rf"""(?i)(?:{"|".join(_CREDENTIAL_NAMES)})["']? *+[=:] *+["']?\z"""


@dataclass(frozen=True)
class BootstrapParams:
    """Pattern acceptance thresholds and iteration limit. If ``n_passes`` is None, scoring runs until convergence."""

    n_passes: int | None = None
    # Smoothing term: pattern confidence = sum of instance scores / (instance count + doubt).
    doubt: float = 1.0
    min_confidence: float = 0.8
    min_known_instances: int = 5


class _PiiKind(NamedTuple):
    name: str
    pattern: str
    # Returns true if the match is PII, false if it definitely is not, and null if its format is inconclusive.
    check: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(split(reverse(_digits(value)), ""), luhn_term))
    return when(length(_digits(value)).between(16, 19), checksum % 10 == 0)


# Lookbehinds and possessive quantifiers keep matching linear on long runs of letters or digits.
PII_KINDS = (
    _PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    _PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."),
            lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4].|1?.?.?)$"),
        ),
    ),
    _PiiKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    _PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: when(length(_digits(value)).between(8, 15), True),
    ),
    # Digit groups, or a token of at least six characters that contains a digit or an at sign.
    _PiiKind(
        "identifier",
        r"(?<![\p{L}0-9_@./-])(?:(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20-][0-9]{2,4}+){2,5}+(?![\p{L}0-9])"
        r"|(?=[\p{L}_./-]*+[0-9@])(?=[\p{L}0-9_@./-]{6})[\p{L}0-9_@]++(?:[./-][\p{L}0-9_@]++)*+)",
        lambda value: when(length(value) < 6, False),
    ),
)
_LEARNED_KIND_INDEX = len(PII_KINDS) - 1


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapParams = BootstrapParams(),
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by kind (in ``PII_KINDS`` order) and then start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score``. The four
    base kinds are leftmost, non-overlapping matches that pass validation, and have a score of 1. Spans of kind
    ``identifier`` are either learned or seeds: secret keys assigned to a name such as ``password``, and entries
    in the ``value`` column of ``seeds``. Only an assigned key may overlap a base span, or an address or card
    number that fails validation.

    Null and empty texts have no spans. Duplicate rows each produce an output row, and an instance counts once
    per pattern regardless of frequency. The confidence threshold is inclusive. Null ids are preserved,
    other columns are ignored, texts are not truncated, and empty input returns an empty result.
    """
    return _with_spans(
        with_document_key(docs.select("doc_id", "text")), seeds, bootstrapping
    ).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapParams = BootstrapParams(),
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<email>``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder that uses the kind of the first span.
    """

    def make_accumulator(text: Column, end: Column) -> Column:
        return struct(text.alias("text"), end.alias("end"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap_length = span["start"] - acc["end"]
        gap = substr("text", acc["end"] + 1, gap_length)
        part = when(
            gap_length >= 0, concat(gap, lit("<"), span["kind"], lit(">"))
        ).otherwise("")
        return make_accumulator(
            concat(acc["text"], part), greatest(acc["end"], span["end"])
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr("text", acc["end"] + 1))

    sorted_spans = array_sort(
        "spans", lambda left, right: left["start"] - right["start"]
    )
    redacted = when(
        size("spans") > 0,
        aggregate(
            sorted_spans,
            make_accumulator(lit(""), lit(0)),
            redact_span,
            append_remainder,
        ),
    )
    redacted_docs = _with_spans(
        with_document_key(docs), seeds, bootstrapping
    ).withColumn("redacted", evaluate_once(redacted))
    return restore_columns(redacted_docs, docs, col("redacted"))


def _with_spans(
    keyed_docs: DataFrame, seeds: DataFrame | None, bootstrapping: BootstrapParams
) -> DataFrame:
    with staging(keyed_docs.sparkSession) as stage:
        mentions = stage(_extract_mentions(keyed_docs))
        base_mentions = mentions.filter(col("kind_no") < _LEARNED_KIND_INDEX)
        candidates = mentions.filter(col("kind_no") == _LEARNED_KIND_INDEX)
        seed_instances = base_mentions.union(candidates.filter("is_credential")).select(
            "instance"
        )
        if seeds is not None:
            seed_instances = seed_instances.union(
                seeds.filter("value IS NOT NULL").select(_hash_instance(col("value")))
            )
        scores = _propagate_scores(
            mentions,
            seed_instances.distinct().withColumn("score", lit(1.0)),
            bootstrapping,
            stage,
        )
        learned_mentions = salted_join(candidates, scores, ["instance"], "key", "inner")
        detections = base_mentions.withColumn("score", lit(1.0)).unionByName(
            learned_mentions
        )
        sorted_spans = sort_array(
            collect_list(struct("kind_no", "start", "end", "score"))
        )
        detections = staged(detections.groupBy("key").agg(sorted_spans.alias("found")))

    def with_kind_name(span: Column) -> Column:
        kind = lit([kind.name for kind in PII_KINDS])[span["kind_no"]].alias("kind")
        return struct(
            kind, *[span[name].alias(name) for name in ("start", "end", "score")]
        )

    return keyed_docs.join(detections, "key", "left").withColumn(
        "spans", transform(coalesce("found", array()), with_kind_name)
    )


def _hash_instance(value: Column) -> Column:
    """Hash the lowercased value up front so that raw PII never reaches shuffle files or intermediate tables."""
    return xxhash64(lower(value)).alias("instance")


def _matches(kind_index: int, text: Column) -> Column:
    """Return all matches of one PII kind, each with its preceding gap length, validation result and patterns."""
    kind = PII_KINDS[kind_index]

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind_index).alias("kind_no"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                length(value).alias("size"),
                kind.check(value).alias("is_personal"),
                _hash_instance(value),
                (value.rlike(_KEY) & _line_end(gaps[index]).rlike(_ASSIGNMENT)).alias(
                    "is_credential"
                ),
                _context_patterns(gaps[index], gaps[index + 1]).alias("contexts"),
                _shape_patterns(value).alias("forms"),
            ),
        )

    def build_if_nonempty(values: Column) -> Column:
        match_structs = let(
            split(text, kind.pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return when(size(values) > 0, match_structs).otherwise(array())

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_if_nonempty)


def _line_end(text: Column) -> Column:
    return substring_index(F.right(text, lit(_CONTEXT_CHARS)), "\n", -1)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build lowercase patterns from a mention's line: the previous word, the previous two, and one on each side."""

    def extract_words(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)

    def build_patterns(left_words: Column) -> Column:
        last = try_element_at(left_words, lit(-1))
        second_last = try_element_at(left_words, lit(-2))
        next_word = get(
            extract_words(substring_index(F.left(after, lit(_CONTEXT_CHARS)), "\n", 1)),
            0,
        )
        left_pattern = concat(last, lit(" _"))
        space = lit(" ")
        return array_compact(
            array(
                left_pattern,
                concat(second_last, space, left_pattern),
                concat(left_pattern, space, next_word),
            )
        )

    return let(extract_words(_line_end(before)), build_patterns)


def _shape_patterns(value: Column) -> Column:
    """Hash a secret key's length with its prefix and with its character classes. Return null for other tokens."""
    prefix_hash = xxhash64(length(value), F.left(value, lit(_KEY_PREFIX_CHARS)))
    alphabet_hash = xxhash64(
        length(value), *[value.rlike(alphabet) for alphabet in _KEY_ALPHABETS]
    )
    return when(value.rlike(_KEY), array(prefix_hash, alphabet_hash))


def _extract_mentions(keyed_docs: DataFrame) -> DataFrame:
    """Extract base spans and candidate identifiers that no base check accepted or rejected, with their offsets."""
    text = col("text")
    matches = concat(
        *[_matches(kind_index, text) for kind_index in range(len(PII_KINDS))]
    )
    exploded = (
        keyed_docs.filter(text.rlike("[0-9@]"))
        .select("key", inline(matches))
        .repartition("key")
    )
    end = (
        F.sum(col("gap") + col("size"))
        .over(Window.partitionBy("key", "kind_no").orderBy("number"))
        .cast("int")
    )
    spans = exploded.withColumn("end", end).withColumn(
        "start", col("end") - col("size")
    )

    is_unclassified = col("is_personal").isNull()
    is_classified = (col("kind_no") < _LEARNED_KIND_INDEX) & ~is_unclassified
    prev_end = F.max(when(is_classified, col("end"))).over(
        Window.partitionBy("key").orderBy("start")
    )
    next_start = F.min(when(is_classified, col("start"))).over(
        Window.partitionBy("key").orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_end > col("start")) | (next_start < col("end")), lit(False)
    )
    is_mention = when(
        col("kind_no") == _LEARNED_KIND_INDEX, is_unclassified & ~overlaps
    ).otherwise(col("is_personal"))
    mentions = spans.withColumn("counts", is_mention).filter(
        col("counts") | col("is_credential")
    )
    return mentions.select(
        "key",
        "kind_no",
        "start",
        "end",
        "instance",
        "is_credential",
        "contexts",
        "forms",
    )


def _propagate_scores(
    mentions: DataFrame, scores: DataFrame, bootstrapping: BootstrapParams, stage: Stage
) -> DataFrame:
    """Propagate scores between instances and patterns until a pass labels no new instances.

    Context patterns are scored on all their instances. Shape patterns are scored only on instances that are known
    PII or appear in a negative context: a key in a rare context is no evidence about its shape, but a checksum after
    "commit" is. The labeled set only grows, so the loop converges. It stops earlier only if ``n_passes`` is set.
    """
    context_edges, shape_edges = (
        stage(mentions.select("instance", explode(name).alias("pattern")).distinct())
        for name in ("contexts", "forms")
    )

    def propagate(instance_scores: DataFrame, edges: DataFrame, how: str) -> DataFrame:
        patterns = _classify_patterns(
            salted_join(edges, instance_scores, ["instance"], "pattern", how),
            bootstrapping,
        )
        propagated = salted_join(
            edges, patterns, ["pattern"], "instance", "inner"
        ).select(*instance_scores.columns)
        return stage(
            instance_scores.union(propagated)
            .groupBy("instance")
            .agg(F.max("score").alias("score"))
        )

    scores = stage(scores)
    for _ in (
        count() if bootstrapping.n_passes is None else range(bootstrapping.n_passes)
    ):
        n_labeled = scores.count()
        context_scores = propagate(scores, context_edges, "left")
        scores = propagate(context_scores, shape_edges, "inner").filter(
            "score IS NOT NULL"
        )
        if scores.count() == n_labeled:
            break
    return scores


def _classify_patterns(
    scored_edges: DataFrame, bootstrapping: BootstrapParams
) -> DataFrame:
    """Return positive patterns with their confidence as ``score``, and negative (non-PII) patterns with a null score."""
    n_labeled = F.count("score")
    n_unlabeled = count_if(col("score").isNull())

    def compute_confidence(weight: Column) -> Column:
        return weight / (F.count("*") + bootstrapping.doubt)

    def meets_thresholds(n_instances: Column, weight: Column) -> Column:
        return (n_instances >= bootstrapping.min_known_instances) & (
            compute_confidence(weight) >= bootstrapping.min_confidence
        )

    patterns = scored_edges.groupBy("pattern").agg(
        when(
            meets_thresholds(n_labeled, F.sum("score")),
            compute_confidence(F.sum("score")),
        ).alias("score"),
        meets_thresholds(n_unlabeled, n_unlabeled).alias("is_refuted"),
    )
    return patterns.filter("score IS NOT NULL OR is_refuted").select("pattern", "score")
