"""Detection of near-duplicates of earlier lines by word-level edit distance, using only DataFrame functions.

This is a segment-partition join over words. A line that allows k edits has k + 1 segments, half anchored
at its start and half at its end, and any near-duplicate contains one of them at nearly the same offset
from that end. Candidate pairs come from bucketing lines by a few word n-grams (``runs``) of each segment.

Lines in an oversized bucket, such as templated text produces, are re-bucketed by the rarest words that
distinguish them from a representative line. Neither step misses a near-duplicate pair, and every match is
verified word by word using 64-bit word hashes.
Verification is expensive, so pairs are prefiltered on the lines' outlines, which hold one letter per word.
"""

from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    map_zip_with,
    octet_length,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cabinpulse.llm.edit_distance import (
    passes_count_filter,
    letter_counts,
    outline,
    passes_outline_filter,
    within_word_edits,
)
from cabinpulse.llm.expressions import let, total
from cabinpulse.llm.segments import segment_offsets
from cabinpulse.operators.joins import lookup_join
from cabinpulse.scratch import Stage

# Spark interprets higher-order array functions, so the segments that most lines have are unrolled to use codegen.
_WRITTEN_OUT = 6

# Above this bucket size, stopping at the first match saves more than skipping pairs compared in another bucket.
_SKIMMED_LINES = 1024

# Below this word count, aligning outlines is cheaper than counting their letters.
_COUNTED_WORDS = 128


def split_words(line: Column) -> Column:
    # Checking for rare whitespace characters is cheaper than replacing them in every line.
    has_only_spaces = line.rlike(r"^[\x20-\x{10FFFF}]*\z")
    normalized = when(has_only_spaces, line).otherwise(
        regexp_replace(line, r"[\x09-\x0D]", " ")
    )
    return array_remove(split(normalized, " "), "")


def allowed_edits(n_words: Column, words_per_edit: int) -> Column:
    """Return the edit distance threshold: one edit per ``words_per_edit`` words, rounded half up."""
    if words_per_edit < 4:
        raise ValueError("words_per_edit must be at least 4")
    return ((n_words + words_per_edit // 2) / words_per_edit).cast("int")


def word_ngram_hashes(words: Column, words_per_edit: int) -> Column:
    """Return the distinct hashes of selected word n-grams of a line. Near-duplicates share at least one.

    The first segments from each end grow by one word each, so n-grams at their ``segment_offsets`` suffice.
    Further inward, an n-gram starts at every position to which a segment can be shifted.
    """
    n_words = F.size(words)
    n_edits = allowed_edits(n_words, words_per_edit)
    # Three segments must fit in the shortest line that allows two edits, and one more in the words each edit adds.
    size = (2 * words_per_edit - words_per_edit // 2 - 1) // 3
    n_unrolled = min(_WRITTEN_OUT, words_per_edit - size + 1)
    *starts, inner_start = accumulate(
        (size + segment for segment in range(n_unrolled)), initial=0
    )

    def hash_ngram(offset: int, size: int, from_end: bool) -> Column:
        return xxhash64(
            F.slice(words, -(offset + size) if from_end else offset + 1, size)
        )

    def hash_segments(last_segment: Column, from_end: bool) -> list[Column]:
        parts = [
            array(
                *[
                    hash_ngram(start + offset, size, from_end)
                    for offset in segment_offsets(segment)
                ]
            )
            for segment, start in enumerate(starts)
        ]
        first = lit(inner_start - n_unrolled)
        last = inner_start + (last_segment - n_unrolled) * size + last_segment
        positions = (
            sequence(n_words - size - last, n_words - size - first)
            if from_end
            else sequence(first, last)
        )
        # Inside a higher-order function, slice would copy the whole word array for each n-gram.
        parts.append(
            transform(
                positions,
                lambda pos: xxhash64(*[get(words, pos + i) for i in range(size)]),
            )
        )
        return [
            _array_if(last_segment >= segment, part)
            for segment, part in enumerate(parts)
        ]

    # A line that allows only one edit may be too short for two full-size segments.
    is_short = (n_edits > 0) & (allowed_edits(n_words - 1, words_per_edit) <= 1)
    short_hashes = array(
        *[hash_ngram(0, words_per_edit // 4, from_end) for from_end in (False, True)]
    )
    head_hashes = hash_segments(shiftright(n_edits, 1), from_end=False)
    tail_hashes = hash_segments(shiftright(n_edits - 1, 1), from_end=True)
    return array_union(
        _array_if(is_short, short_hashes),
        _array_if(n_edits > 1, concat(*head_hashes, *tail_hashes)),
    )


def _array_if(condition: Column, values: Column) -> Column:
    return when(condition, values).otherwise(array())


def sharing_a_run(
    lines: DataFrame, words_per_edit: int, bucket_lines: int, stage: Stage
) -> DataFrame:
    """Return a row per ``place`` and shared n-gram, stored in ``crowded`` for oversized buckets and otherwise ``run``.

    An n-gram shared by only two lines is dropped if their ``n_words`` differ too much for near-duplicates.
    """
    ngrams = lines.select("place", "n_words", explode("runs").alias("run"))
    min_words = F.min("n_words")
    max_words = F.max("n_words")
    count = F.count("*")
    may_match = (count > 2) | (
        (count == 2)
        & (max_words - min_words <= allowed_edits(min_words, words_per_edit))
    )
    buckets = ngrams.groupBy("run").agg(
        count.alias("count"), may_match.alias("may_meet")
    )
    shared = stage(buckets.filter("may_meet").select("run", "count"))
    ngram = col("run")
    is_oversized = col("count") > bucket_lines
    joined = lookup_join(ngrams, shared, ["run"], "place", "inner")
    return joined.select(
        "place",
        when(~is_oversized, ngram).alias("run"),
        when(is_oversized, ngram).alias("crowded"),
    )


def near_by_words(
    candidates: DataFrame, words_per_edit: int, stage: Stage
) -> DataFrame:
    """Return the ``place`` of each near-duplicate of an earlier candidate, using ``line``, ``runs`` and ``crowded``."""
    lines = candidates.withColumn("crowded", F.size("crowded") > 0).filter(
        "crowded OR size(runs) > 0"
    )
    lines = lines.select(
        "place", "crowded", "line", outline(split_words(col("line"))).alias("outline")
    )
    n_words = octet_length("outline")
    n_edits = allowed_edits(n_words, words_per_edit)
    counts = when(n_words >= _COUNTED_WORDS, letter_counts(col("outline")))
    lines = stage(
        lines.withColumns({"n_words": n_words, "n_edits": n_edits, "counts": counts})
    )
    ngram_buckets = candidates.select("place", explode("runs").alias("bucket"))
    word_buckets = _bucket_by_rarest_words(
        lines.filter("crowded"), _select_templates(candidates, stage), stage
    )
    members = _deduplicate_buckets(stage(ngram_buckets.union(word_buckets)), stage)
    # Force sort-merge joins: near-duplicates compress so well that their stored size understates broadcast memory.
    lines, others = lines.hint("merge"), _prefix_with_other(lines).hint("merge")

    # Most duplicates match the line that is earliest in most of their buckets. Only the rest need a full search.
    later = members.filter("earliest < place")
    earliest_counts = later.groupBy("place", "earliest").count()
    best_candidate = F.min(struct(-col("count"), "earliest"))["earliest"]
    pairs = earliest_counts.groupBy("place").agg(best_candidate.alias("other_place"))
    resolved = stage(
        pairs.join(lines, "place")
        .join(others, "other_place")
        .filter(_is_near_duplicate())
        .select("place")
    )
    later = stage(later.join(resolved, "place", "anti"))
    pending_buckets = stage(later.groupBy("bucket").agg(F.max("place").alias("latest")))
    earlier = lookup_join(
        members, pending_buckets, ["bucket"], "place", "inner"
    ).filter("place < latest")

    # Lines that share several buckets are compared only in the one with the lowest key.
    lower_buckets = F.filter("buckets", lambda bucket: bucket < col("bucket"))
    later = _with_lines(later, lines).withColumn(
        "buckets", _array_if(col("n_lines") <= _SKIMMED_LINES, lower_buckets)
    )
    earlier = _prefix_with_other(_with_lines(earlier, lines)).hint("merge")
    is_match = _is_near_duplicate(~arrays_overlap("buckets", "other_buckets"))
    matched = later.join(
        earlier, (col("bucket") == col("other_bucket")) & is_match, "semi"
    )
    return resolved.union(matched.select("place"))


def _with_lines(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each bucket member to its line and add an array of all ``buckets`` it belongs to."""
    grouped = members.groupBy("place").agg(
        collect_list(struct("bucket", "n_lines")).alias("memberships")
    )
    buckets = col("memberships.bucket").alias("buckets")
    return grouped.join(lines, "place").select(
        *lines.columns, buckets, inline("memberships")
    )


def _hashed_words(line_col: str) -> Column:
    return transform(split_words(col(line_col)), lambda word: xxhash64(word))


def _prefix_with_other(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"other_{name}" for name in rows.columns])


def _is_near_duplicate(*cheap_filters: Column) -> Column:
    n_edits = least("n_edits", "other_n_edits")
    filters = [
        F.abs(col("n_words") - col("other_n_words")) <= n_edits,
        col("other_place") < col("place"),
        coalesce(
            passes_count_filter(col("counts"), col("other_counts"), n_edits), lit(True)
        ),
        *cheap_filters,
        passes_outline_filter(col("outline"), col("other_outline"), n_edits),
    ]
    return when(
        reduce(and_, filters),
        within_word_edits(_hashed_words("line"), _hashed_words("other_line"), n_edits),
    )


def _select_templates(candidates: DataFrame, stage: Stage) -> DataFrame:
    """Pair each ``place`` with the template line (``other_place``) of each of its oversized buckets.

    Any line in a bucket is a valid template. The one in the most oversized buckets is chosen as most representative.
    """
    ngrams = candidates.select(
        "place", F.size("crowded").alias("n_crowded"), explode("crowded").alias("run")
    )
    templates = stage(
        ngrams.groupBy("run").agg(
            F.max(struct("n_crowded", "place"))["place"].alias("other_place")
        )
    )
    return (
        lookup_join(ngrams, templates, ["run"], "place", "inner")
        .select("place", "other_place")
        .distinct()
    )


def _bucket_by_rarest_words(
    lines: DataFrame, templates: DataFrame, stage: Stage
) -> DataFrame:
    """Bucket each line by its ``n_edits`` + 1 rarest excess words, those not in the template (prefix filtering).

    A near-duplicate lacks at most ``n_edits`` of them, so the rarest shared one is in both prefixes. If two lines
    share none, neither has more than ``n_edits``, and both are assigned to the template's own bucket.

    Each occurrence of a word counts as a distinct word, otherwise lines with few distinct words would all look alike.
    A word is still looked up only once per line: its occurrences share its rank, with the last one first.
    """
    lines = lines.select(
        "place", "n_edits", _word_counts(_hashed_words("line")).alias("words")
    )
    pairs = templates.join(lines.hint("merge"), "place").join(
        _prefix_with_other(lines).hint("merge"), "other_place"
    )
    pair_cols = ("place", "other_place", "n_edits")
    pairs = stage(
        pairs.select(
            *pair_cols, _excess_words(col("words"), col("other_words")).alias("own")
        )
    )
    words = pairs.select(*pair_cols, explode("own").alias("word", "repeats"))
    words = words.select(
        *pair_cols, xxhash64("other_place", "word").alias("bucket"), "repeats.*"
    )
    with_counts = lookup_join(
        words, stage(words.groupBy("bucket").count()), ["bucket"], "place", "inner"
    )
    rarity_window = Window.partitionBy("place", "other_place").orderBy(
        "count", "bucket"
    )
    n_rarer = F.sum("n_own").over(rarity_window) - col("n_own")
    ranked = with_counts.withColumn(
        "n_taken", least("n_own", col("n_edits") + 1 - n_rarer)
    )
    occurrences = expr("explode(sequence(n_all - n_taken + 1, n_all))")
    rarest = ranked.filter("n_taken > 0 AND count > 1").withColumn(
        "repeat", occurrences
    )
    near_template = pairs.filter(total(map_values("own")["n_own"]) <= col("n_edits"))
    template_buckets = near_template.select(
        "place", xxhash64("other_place").alias("bucket")
    )
    return template_buckets.union(rarest.select("place", xxhash64("bucket", "repeat")))


def _word_counts(words: Column) -> Column:
    """Return a map from each word to its number of occurrences."""

    def build_count_map(sorted_words: Column, starts: Column) -> Column:
        def build_entry(start: Column, index: Column) -> Column:
            return struct(
                sorted_words[start],
                coalesce(get(starts, index + 1), F.size(sorted_words)) - start,
            )

        return map_from_entries(transform(starts, build_entry))

    def count_sorted(sorted_words: Column) -> Column:
        boundaries = transform(
            sorted_words,
            lambda word, i: when(~word.eqNullSafe(get(sorted_words, i - 1)), i),
        )
        return let(
            F.filter(boundaries, lambda i: i.isNotNull()),
            lambda starts: build_count_map(sorted_words, starts),
        )

    return let(sort_array(words), count_sorted)


def _excess_words(counts: Column, template_counts: Column) -> Column:
    """Map each word that occurs more often in a line than in its template to its total and excess counts."""

    def diff_counts(_: Column, line_count: Column, template_count: Column) -> Column:
        return struct(
            line_count.alias("n_all"),
            (line_count - coalesce(template_count, lit(0))).alias("n_own"),
        )

    return map_filter(
        map_zip_with(counts, template_counts, diff_counts),
        lambda _, diff: diff["n_own"] > 0,
    )


def _deduplicate_buckets(members: DataFrame, stage: Stage) -> DataFrame:
    """Deduplicate buckets by a 128-bit hash of their members, since two long lines can share many n-grams."""
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n_lines"),
        F.min("place").alias("earliest"),
        bit_xor(xxhash64("place")).alias("digest"),
        bit_xor(xxhash64(lit(1), "place")).alias("second_digest"),
    )
    grouped = buckets.filter("n_lines > 1").groupBy(
        "digest", "second_digest", "earliest", "n_lines"
    )
    unique_buckets = stage(
        grouped.agg(F.min("bucket").alias("bucket")).select(
            "bucket", "earliest", "n_lines"
        )
    )
    return stage(lookup_join(members, unique_buckets, ["bucket"], "place", "inner"))
