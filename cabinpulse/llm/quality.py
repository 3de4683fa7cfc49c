"""Line-level quality filtering, using only DataFrame functions and no shuffle.

Each line is checked against punctuation, navigation and boilerplate rules. Failing lines are removed,
and a document is rejected if too much of its text is removed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from cabinpulse.llm.documents import (
    WORD,
    is_blank,
    restore_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from cabinpulse.llm.expressions import let, evaluate_once, total, word_windows

_SYMBOLS = "#*$%&|<>"
_SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATOR = r"[|»›·•]| [>/] "
_IMMEDIATE_REPEATS = r"(?<!\S)(\S++)(?:\s++\1(?!\S))++"

# Link and button labels, matched against the whole line.
_NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "(?:next|previous)(?: page| post| article)?",
    "back(?: to (?:top|home))?",
    "(?:read|show|load|learn) more",
    "continue reading",
    "click here",
    "skip to (?:main )?content",
    "(?:log|sign) ?(?:in|out|up)",
    r"share(?: this| on \w+)?",
    r"page \d+(?: of \d+)?",
    r"\d+ (?:comments?|likes?|shares?|views?)",
)

# Phrases from legal, cookie and subscription notices, matched anywhere in a short line.
_NOTICE_PHRASES = (
    "all rights reserved",
    r"(?:©|copyright) ?(?:\(c\) ?)?\d{4}",
    "licensed under",
    "released under the .{1,40} licen[sc]e",
    "privacy policy",
    "terms (?:of use|of service|and conditions)",
    "cookie (?:policy|settings)",
    "(?:uses?|use of|accept(?: all)?) cookies",
    "enable javascript",
    "javascript is (?:disabled|required)",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level rules, followed by those for the line-level rules."""

    min_words: int = 20
    repeat_window_words: int = 8
    max_repeat_percent: int = 30
    max_removed_share: float = 0.4

    max_symbol_share: float = 0.1
    max_capital_share: float = 0.6
    max_stutter_share: float = 0.5
    # The three ratio thresholds above apply only to lines with at least this many characters.
    min_chars_for_shares: int = 20
    max_menu_item_chars: int = 25
    max_notice_chars: int = 200


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per document with its quality metrics, filter result and cleaned text.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points, and ``#*$%&|<>``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words`` counts words in windows that are repeated within the text, including the first occurrence.
    - ``base_failed`` flags too few words or too many repeated words. All of the above are computed on the input.
    - ``removed_lines`` holds the line number and first violated rule of each removed line, ``removed_share``
      their fraction of all line characters, and ``clean_text`` the remaining lines, including blank ones.
    - ``kept`` is true unless ``base_failed`` is set or ``removed_share`` exceeds its limit. Limits are inclusive.

    Null text is treated as empty and fails the minimum word count. Rows are evaluated independently, so duplicates
    and null ids have no effect. Other columns are ignored, texts are not truncated, and empty input returns no rows.
    """
    text = text_or_empty()
    nonblank_lines = F.filter(split(text, "\n"), lambda line: ~is_blank(line))
    return _judged(docs.select("doc_id", "text"), rules).select(
        "doc_id",
        "words.n_words",
        F.length(regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
        .cast("long")
        .alias("word_chars"),
        _count_chars(text, _SYMBOLS).cast("long").alias("n_symbols"),
        let(nonblank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        "words.n_repeat_words",
        "base_failed",
        "kept",
        "cleaning.*",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the ``quality_report`` rules, with cleaned text and all columns preserved."""
    return restore_columns(
        _judged(alias_passthrough_columns(docs), rules).filter("kept"),
        docs,
        col("cleaning.clean_text"),
    )


def first_violated_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that the line violates, or null if it passes all rules."""

    def evaluate_rules(length: Column) -> Column:
        def exceeds_ratio(n_chars: Column, max_ratio: float) -> Column:
            return (length >= rules.min_chars_for_shares) & (
                n_chars > max_ratio * length
            )

        def matches_short_line(pattern: str) -> Column:
            return (length <= rules.max_notice_chars) & lower(line).rlike(pattern)

        n_separators = regexp_count(line, lit(_MENU_SEPARATOR))
        is_menu = let(
            n_separators,
            lambda n: (n >= 2) & (length <= (n + 1) * rules.max_menu_item_chars),
        )
        n_repeated_chars = length - F.length(
            regexp_replace(line, _IMMEDIATE_REPEATS, "$1")
        )
        # Allow a paragraph to end with a name or a number, as long as a sentence ends in its second half.
        has_sentence_end = line.endswith(".") | substr(
            line, (length / 2).cast("int")
        ).rlike(_SENTENCE_END)
        return (
            when(is_blank(line), None)
            .when(
                is_menu
                | matches_short_line(rf"^\W*(?:{'|'.join(_NAVIGATION_PHRASES)})\W*$"),
                "navigation",
            )
            .when(matches_short_line("|".join(_NOTICE_PHRASES)), "boilerplate")
            .when(
                exceeds_ratio(
                    _count_chars(line, _SYMBOLS + "!{}=~^"), rules.max_symbol_share
                ),
                "symbols",
            )
            .when(
                exceeds_ratio(_count_chars(line, r"\p{Lu}"), rules.max_capital_share),
                "capitals",
            )
            .when(exceeds_ratio(n_repeated_chars, rules.max_stutter_share), "stutter")
            .when(~has_sentence_end, "punctuation")
        )

    return let(F.length(line), evaluate_rules)


def _judged(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_word_stats(words: Column) -> Column:
        n_repeated = _n_repeat_words(words, rules.repeat_window_words)
        return struct(
            F.size(words).cast("long").alias("n_words"),
            n_repeated.alias("n_repeat_words"),
        )

    def check_line(line: Column, line_no: Column) -> Column:
        return struct(
            line.alias("line"),
            line_no.alias("line_no"),
            first_violated_rule(line, rules).alias("rule"),
        )

    docs = docs.withColumn(
        "words",
        evaluate_once(
            let(regexp_extract_all(text_or_empty(), lit(WORD), 0), compute_word_stats)
        ),
    )
    docs = docs.withColumn(
        "cleaning",
        evaluate_once(
            let(transform(split(text_or_empty(), "\n"), check_line), _clean_lines)
        ),
    )
    n_words = col("words.n_words")
    n_repeated = col("words.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (
        col("cleaning.removed_share") <= rules.max_removed_share
    )
    return docs.withColumns({"base_failed": base_failed, "kept": passes_filter})


def _clean_lines(lines: Column) -> Column:
    def sum_lengths(line_structs: Column) -> Column:
        return total(transform(line_structs, lambda line: F.length(line["line"])))

    removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    return struct(
        transform(removed_lines, lambda line: line.dropFields("line")).alias(
            "removed_lines"
        ),
        (sum_lengths(removed_lines) / greatest(sum_lengths(lines), lit(1))).alias(
            "removed_share"
        ),
        array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["line"], "\n"
        ).alias("clean_text"),
    )


def _count_chars(text: Column, char_class: str) -> Column:
    """Count the characters in the text that match a regex character class."""
    return F.length(regexp_replace(text, f"[^{char_class}]+", ""))


def _n_repeat_words(words: Column, size: int) -> Column:
    """Count the words covered by any window of ``size`` words that occurs more than once."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, index - 1)["window"],
                get(sorted_entries, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, index: least(get(starts, index + 1) - start, lit(size)),
            )
        )

    def count_repeated_words(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        n_repeated = let(
            let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(
            F.size(array_distinct(windows)) < F.size(windows), n_repeated
        ).otherwise(0)

    return let(word_windows(words, size), count_repeated_words)
