"""Remove exact and near-duplicate lines using only DataFrame functions.

Matching uses a segment-partition join (Pass-Join; Li et al., 2011). Each line is indexed by its
length and each of its ``max_edits + 1`` segments. The edits must leave one segment unchanged, so a
near duplicate contains that segment at nearly the same position and can find it with substring probes.

Lines are first blocked on a few segment hashes. Only candidates that share a hash are joined back to
their text, indexed and probed. Oversized buckets, typically caused by templated text, are split by
applying the same scheme to the text their lines do not share. In the resulting small buckets, a semi
join finds lines with an earlier match under the bit-parallel edit distance check; no pairs are materialized.

Duplicate paragraphs differ by whole words, with more edits in longer paragraphs. The join in
``word_edits`` detects these in the same passes over the text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    overlay,
    posexplode,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cabinpulse.llm.documents import (
    is_blank,
    with_document_key,
    restore_columns,
    text_or_empty,
)
from cabinpulse.llm.edit_distance import (
    bigram_parities,
    shared_prefix_length,
    passes_sketch_filter,
    within_edits,
)
from cabinpulse.llm.expressions import let, evaluate_once
from cabinpulse.llm.segments import segment_offsets
from cabinpulse.llm.word_edits import (
    allowed_edits,
    near_by_words,
    sharing_a_run,
    word_ngram_hashes,
    split_words,
)
from cabinpulse.operators.joins import lookup_join
from cabinpulse.scratch import Stage, staged, staging
from cabinpulse.sizing import broadcast_if_small, fits_broadcast

# Up to this many probes per bucket, comparing all pairs is cheaper than computing sketches.
_UNSKETCHED_PROBES = 4


def build_line_dedup_report(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    bucket_lines: int = 256,
    words_per_edit: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_exact``, ``n_near`` and the deduplicated ``text`` for each document.

    Text is split on line feeds. A line is removed if it is an exact duplicate (``n_exact``) or otherwise
    a near duplicate (``n_near``) of an earlier input line in any document. Near duplicates must both have
    at least ``min_length`` characters, since one or two edits usually change the meaning of a shorter line.
    They may differ by up to ``max_edits`` character edits, or by one word insertion, deletion or
    substitution per ``words_per_edit`` words of the line with fewer words, rounded half up: by default,
    one edit from 10 words, two from 30, and so on. Words are split on whitespace. ``bucket_lines`` is the
    size threshold for splitting a bucket and does not affect the result.

    Blank lines are preserved and not counted. Null text is treated as empty. If a row is duplicated,
    the second copy loses all its lines. Null IDs sort last. Other columns are ignored, long lines are
    never truncated, and empty input produces an empty result.
    """
    deduped_df = _deduplicate_lines(
        with_document_key(docs.select("doc_id", "text")),
        max_edits,
        min_length,
        bucket_lines,
        words_per_edit,
    )
    return deduped_df.select("doc_id", "outcome.*")


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    bucket_lines: int = 256,
    words_per_edit: int = 20,
) -> DataFrame:
    """Deduplicate lines as in ``build_line_dedup_report``, preserving all input columns.

    Documents that lose every line are dropped.
    """
    deduped_df = _deduplicate_lines(
        with_document_key(docs), max_edits, min_length, bucket_lines, words_per_edit
    )
    outcome = col("outcome")
    all_lines_removed = (outcome["n_lines"] > 0) & (
        outcome["n_exact"] + outcome["n_near"] == outcome["n_lines"]
    )
    return restore_columns(deduped_df.filter(~all_lines_removed), docs, outcome["text"])


def _deduplicate_lines(
    rows: DataFrame,
    max_edits: int,
    min_length: int,
    bucket_lines: int,
    words_per_edit: int,
) -> DataFrame:
    with staging(rows.sparkSession, dictionaries=False) as stage:
        # The line hash table is large, so release it as soon as the candidates are materialized.
        with staging(rows.sparkSession, dictionaries=False) as temp_stage:
            hashed_lines = temp_stage(
                _first_occurrences(rows, max_edits, min_length, words_per_edit)
            )
            hash_matches = _find_shared_segments(hashed_lines, temp_stage).unionByName(
                sharing_a_run(hashed_lines, words_per_edit, bucket_lines, temp_stage),
                allowMissingColumns=True,
            )
            originals, candidates = stage(hashed_lines.select("place")), stage(
                _group_candidates_by_document(hash_matches)
            )
        candidates = stage(_with_lines(candidates, rows, max_edits, min_length))
        probe_lines = _find_shared_buckets(
            candidates.filter("buckets IS NOT NULL"), max_edits, stage
        )
        entries = _build_probe_entries(probe_lines, col("line"), max_edits).filter(
            array_contains("shared", col("bucket"))
        )
        entries = _split_large_buckets(
            stage(entries.drop("shared")), max_edits, bucket_lines, stage
        )
        near_duplicates = _find_near_duplicate_entries(entries, max_edits).select(
            "place"
        )
        near_duplicates = near_duplicates.union(
            near_by_words(candidates, words_per_edit, stage)
        )
        labeled_lines = originals.select(
            "place.key", col("place.line_no").alias("original")
        ).unionByName(
            near_duplicates.select("place.key", col("place.line_no").alias("near")),
            allowMissingColumns=True,
        )
        agg_exprs = [
            collect_list("original").alias("original"),
            collect_set("near").alias("near"),
        ]
        line_numbers_by_doc = staged(labeled_lines.groupBy("key").agg(*agg_exprs))
    return rows.join(line_numbers_by_doc, "key", "left").withColumn(
        "outcome", evaluate_once(let(_lines(), _dedup_result))
    )


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _dedup_result(lines: Column) -> Column:
    original_indices, near_dup_indices = (
        coalesce(name, array().cast("array<int>")) for name in ("original", "near")
    )

    def build_result(blank_indices: Column) -> Column:
        retained_indices = sort_array(
            concat(array_except(original_indices, near_dup_indices), blank_indices)
        )
        n_lines = F.size(lines) - F.size(blank_indices)
        return struct(
            n_lines.cast("long").alias("n_lines"),
            (n_lines - F.size(original_indices)).cast("long").alias("n_exact"),
            F.size(near_dup_indices).cast("long").alias("n_near"),
            concat_ws("\n", transform(retained_indices, lambda idx: lines[idx])).alias(
                "text"
            ),
        )

    return let(
        array_compact(transform(lines, lambda line, idx: when(is_blank(line), idx))),
        build_result,
    )


def _probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return probes as (length difference, segment index, shift), with the line's own segments first.

    The length difference is how much shorter the target line is. Some unchanged segment i has at most
    i edits before it and at most ``max_edits`` - i after it, which bounds the shift from both ends.
    """
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(probes, key=lambda probe: (probe[0], abs(probe[2])))


def _substrings(
    text: Column, length: Column, max_edits: int, *parent_keys: Column
) -> list[tuple[Column, Column, Column]]:
    """Return the bucket hash, substring start and substring length for each probe."""
    substrings = []
    for length_diff, segment, shift in _probes(max_edits):
        target_length = length - length_diff
        begin, end = (
            (target_length * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        start, size = begin + (shift + 1), end - begin
        substrings.append(
            (
                xxhash64(
                    *parent_keys,
                    target_length,
                    lit(segment),
                    substring(text, start, size),
                ),
                start,
                size,
            )
        )
    return substrings


def _segment_hashes(
    line: Column, length: Column, max_edits: int, min_length: int
) -> Column:
    """Hash a line's segments into blocking keys. Near duplicates share at least one key.

    A line has far fewer keys than probes. Lines are binned by length and segmented using the bin's
    minimum length. A line within ``max_edits`` of the previous bin is segmented for both bins.
    """
    bin_width = max(4 * max_edits, 1)
    bin_offset = (length - min_length) % bin_width

    def substring_bytes(start: Column, size: Column) -> Column:
        # Spark scans a string to find a character offset, but can access a byte offset directly.
        byte_slice = substring(line.cast("binary"), start, size)
        return when(length == octet_length(line), byte_slice).otherwise(
            substring(line, start, size).cast("binary")
        )

    def hash_segments(bin_min_length: Column) -> Column:
        size = (bin_min_length / (max_edits + 1)).cast("int")
        hashes = []
        for idx in range(max_edits + 1):
            segment, from_end = divmod(idx, 2)
            begin = length - (segment + 1) * size if from_end else segment * size
            substrings = [
                substring_bytes(begin + (offset + 1), size - segment)
                for offset in segment_offsets(segment)
            ]
            hashes += [xxhash64(bin_min_length, lit(idx), text) for text in substrings]
        return array(*hashes)

    bin_start = length - bin_offset
    is_near_boundary = (bin_offset < max_edits) & (bin_start > min_length)
    return concat(
        hash_segments(bin_start),
        when(is_near_boundary, hash_segments(bin_start - bin_width)).otherwise(array()),
    )


def _first_occurrences(
    rows: DataFrame, max_edits: int, min_length: int, words_per_edit: int
) -> DataFrame:
    """Return each distinct line's first position (``place``), word count (``n_words``) and hashes.

    ``pieces`` holds segment hashes and ``runs`` holds word n-gram hashes. Exact duplicates are combined
    map-side, and only the lines that remain after the shuffle are segmented.
    """
    line, length = col("line"), col("length")
    lines = rows.select("key", posexplode(_lines()).alias("line_no", "line")).filter(
        ~is_blank(line)
    )
    # Spark uses sort-based aggregation here, which is faster with a numeric leading key.
    distinct_lines = lines.groupBy(xxhash64(line), line).agg(
        F.min(struct("key", "line_no")).alias("place")
    )
    # One character edit costs at most two word edits, so the word-level join is sufficient for long lines.
    needs_probes = (
        allowed_edits(F.size("words") - max_edits, words_per_edit) < 2 * max_edits
    )
    return distinct_lines.withColumns(
        {"length": F.length(line), "words": split_words(line)}
    ).select(
        "place",
        F.size("words").alias("n_words"),
        when(
            (length >= min_length) & needs_probes,
            _segment_hashes(line, length, max_edits, min_length),
        ).alias("pieces"),
        when(
            length >= min_length, word_ngram_hashes(col("words"), words_per_edit)
        ).alias("runs"),
    )


def _find_shared_segments(hashed_lines: DataFrame, stage: Stage) -> DataFrame:
    """Return each line's ``place`` with ``probes`` set to true, once per non-unique segment hash."""
    segments = hashed_lines.select("place", explode("pieces").alias("piece"))
    shared_segments = stage(
        segments.groupBy("piece").count().filter("count > 1").select("piece")
    )
    return segments.join(broadcast_if_small(shared_segments), "piece").select(
        "place", lit(True).alias("probes")
    )


def _group_candidates_by_document(hash_matches: DataFrame) -> DataFrame:
    """Collect each document's candidate lines and their match details into a ``suspects`` array."""
    lines = hash_matches.groupBy("place.key", "place.line_no").agg(
        bool_or("probes").alias("probes"),
        collect_list("run").alias("runs"),
        collect_list("crowded").alias("crowded"),
    )
    return lines.groupBy("key").agg(
        collect_list(struct("line_no", "probes", "runs", "crowded")).alias("suspects")
    )


def _with_lines(
    candidates: DataFrame, rows: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each candidate with its ``line`` text and, if ``probes`` is set, its probe ``buckets``."""

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "suspects",
            lambda candidate: candidate.withField("line", lines[candidate["line_no"]]),
        )

    # Few documents have candidates. If their keys fit in a broadcast, filter first to avoid shuffling the rest.
    if fits_broadcast(candidates.select("key")):
        rows = rows.join(broadcast(candidates.select("key")), "key", "semi")
    candidate_lines = rows.join(candidates, "key").select(
        "key", inline(let(_lines(), attach_line_text))
    )
    line, length = col("line"), col("length")
    probe_buckets = [
        when(length - length_diff >= min_length, bucket)
        for (length_diff, _, _), (bucket, _, _) in zip(
            _probes(max_edits), _substrings(line, length, max_edits)
        )
    ]
    position = struct("key", "line_no")
    buckets = when(col("probes"), array(*probe_buckets))
    candidate_lines = candidate_lines.withColumn("length", F.length(line))
    return candidate_lines.select(
        position.alias("place"), "line", buckets.alias("buckets"), "runs", "crowded"
    )


def _find_shared_buckets(lines: DataFrame, max_edits: int, stage: Stage) -> DataFrame:
    """Return lines with ``shared`` buckets, meaning those with an indexed segment and more than one probe.

    A ``sketch`` is computed only for lines in a bucket with more than ``_UNSKETCHED_PROBES`` probes.
    """
    probes = lines.select(
        "place", posexplode("buckets").alias("probe", "bucket")
    ).filter("bucket IS NOT NULL")
    bucket_stats = probes.groupBy("bucket").agg(
        count("*").alias("n_probes"), F.min("probe").alias("probe")
    )
    shared_buckets = stage(
        bucket_stats.filter((col("n_probes") > 1) & (col("probe") <= max_edits)).drop(
            "probe"
        )
    )
    matches = probes.join(broadcast_if_small(shared_buckets), "bucket").groupBy("place")
    matches = matches.agg(
        collect_set("bucket").alias("shared"), F.max("n_probes").alias("n_probes")
    )
    sketch = when(col("n_probes") > _UNSKETCHED_PROBES, bigram_parities(col("line")))
    return matches.join(lines.hint("merge"), "place").select(
        "place", "line", sketch.alias("sketch"), "shared"
    )


def _build_probe_entries(lines: DataFrame, text: Column, max_edits: int) -> DataFrame:
    """Return one row per probe of ``text`` with its ``bucket``, remaining text (``rest``) and ``indexed`` flag.

    If the input is already bucketed, the new buckets subdivide the existing ones.
    """
    has_bucket = "bucket" in lines.columns
    parent_keys, was_indexed = (
        ([col("bucket")], col("indexed")) if has_bucket else ([], lit(True))
    )
    entries = [
        struct(
            bucket.alias("bucket"),
            overlay(text, lit(""), start, size).alias("rest"),
            (was_indexed & lit(probe_idx <= max_edits)).alias("indexed"),
        )
        for probe_idx, (bucket, start, size) in enumerate(
            _substrings(text, col("length"), max_edits, *parent_keys)
        )
    ]
    passthrough_cols = [
        name for name in lines.columns if name not in ("bucket", "rest", "indexed")
    ]
    return lines.withColumn("length", F.length(text)).select(
        *passthrough_cols, inline(array(*entries))
    )


def _split_large_buckets(
    entries: DataFrame, max_edits: int, bucket_lines: int, stage: Stage
) -> DataFrame:
    """Split buckets until each has at most ``bucket_lines`` indexed lines or contains only near duplicates.

    Near duplicates aligned on a segment stay within ``max_edits`` once it is removed, so their
    remainders still share a sub-bucket.
    """
    completed_dfs = []
    while True:
        n_indexed = count_if("indexed")
        max_rest_length = F.max(when(col("indexed"), F.length("rest")))
        bucket_flags = entries.groupBy("bucket").agg(
            ((n_indexed > 0) & (count("*") > 1)).alias("shared"),
            ((n_indexed > bucket_lines) & (max_rest_length > max_edits)).alias(
                "crowded"
            ),
        )
        shared_buckets = stage(
            bucket_flags.filter("shared").select("bucket", "crowded")
        )
        entries = lookup_join(entries, shared_buckets, ["bucket"], "place", "inner")
        completed_dfs.append(entries.filter("NOT crowded"))
        if shared_buckets.filter("crowded").isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs)
        entries_to_split = _trim_bucket_affixes(
            entries.filter("crowded").drop("crowded"), stage
        )
        entries = _build_probe_entries(stage(entries_to_split), col("rest"), max_edits)


def _trim_bucket_affixes(entries: DataFrame, stage: Stage) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``.

    Only the lexicographic minimum and maximum need comparing, using reversed strings for the suffix.
    """
    rest = col("rest")
    affixes = entries.groupBy("bucket").agg(
        shared_prefix_length(F.min(rest), F.max(rest)).alias("prefix"),
        shared_prefix_length(F.min(reverse(rest)), F.max(reverse(rest))).alias(
            "suffix"
        ),
        F.min(F.length(rest)).alias("shortest"),
    )
    affixes = stage(
        affixes.selectExpr(
            "bucket", "prefix", "least(prefix + suffix, shortest) AS n_shared"
        )
    )
    trimmed = substring(rest, col("prefix") + 1, F.length(rest) - col("n_shared"))
    return (
        lookup_join(entries, affixes, ["bucket"], "place")
        .withColumn("rest", trimmed)
        .select(*entries.columns)
    )


def _find_near_duplicate_entries(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return entries within ``max_edits`` of an earlier line in their bucket. At least one side must be indexed."""
    target_flags = when(col("indexed"), lit([True, False])).otherwise(lit([True]))
    later_df = entries.select(
        "bucket",
        "place",
        "line",
        "sketch",
        explode(target_flags).alias("meets_indexed"),
    )
    earlier_df = entries.select(
        *[col(name).alias(f"other_{name}") for name in entries.columns]
    )
    passes_sketch = coalesce(
        passes_sketch_filter(col("sketch"), col("other_sketch"), max_edits), lit(True)
    )
    is_candidate = (col("other_place") < col("place")) & passes_sketch
    is_near_duplicate = when(
        is_candidate, within_edits(col("line"), col("other_line"), max_edits)
    )
    same_bucket = (col("bucket") == col("other_bucket")) & (
        col("meets_indexed") == col("other_indexed")
    )
    return later_df.join(earlier_df, same_bucket & is_near_duplicate, "semi")
