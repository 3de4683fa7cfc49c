import random
from functools import cache

import pytest
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    length,
    levenshtein,
    lit,
    raise_error,
)

from cabinpulse.llm import line_dedup, queries, word_edits
from cabinpulse.llm.edit_distance import (
    bigram_parities,
    shared_prefix_length,
    passes_sketch_filter,
    within_edits,
)
from cabinpulse.llm.line_dedup import drop_duplicate_lines, build_line_dedup_report
from cabinpulse.llm.segments import segment_offsets
from cabinpulse.operators.joins import lookup_join
from cabinpulse.sources import files
from tests.llm import support
from tests.llm.support import bag, documents, make_edge_case_documents, prose


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits or left == right or not max_edits:
        return left == right
    pos = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(left[pos + a :], right[pos + b :], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def is_within_word_edit_distance(left, right, words_per_edit):
    max_edits = int(min(len(left), len(right)) / words_per_edit + 0.5)
    if (
        not max_edits
        or abs(len(left) - len(right)) > max_edits
        or len(set(left) - set(right)) > max_edits
    ):
        return False
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1] <= max_edits


def brute_force_report(rows, max_edits=2, min_length=20, words_per_edit=20):
    split_words = cache(support.words_of)

    def is_near_duplicate(left, right):
        return is_within_edit_distance(
            left, right, max_edits
        ) or is_within_word_edit_distance(
            split_words(left), split_words(right), words_per_edit
        )

    seen, report = set(), []
    for doc_id, text in support.sort_documents(rows):
        kept_lines, n_lines, n_exact, n_near = [], 0, 0, 0
        for line in (text or "").split("\n"):
            if not support.words_of(line):
                kept_lines.append(line)
                continue
            n_lines += 1
            if line in seen:
                n_exact += 1
            elif any(
                min(len(line), len(other)) >= min_length
                and is_near_duplicate(line, other)
                for other in seen
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            seen.add(line)
        report.append((doc_id, n_lines, n_exact, n_near, "\n".join(kept_lines)))
    return bag(report)


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def make_near_duplicate_documents(seed, n_clusters, cluster_size, alphabet):
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 45))) for _ in range(n_clusters)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 5), alphabet)
        for base in base_lines
        for _ in range(cluster_size)
    ]
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_bit_parallel_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("ab😀é", k=rng.randint(0, 90))) for _ in range(1500)]
    pairs = [
        (
            text,
            apply_random_edits(rng, text, rng.randint(0, 3 * max_edits + 3), "ab😀é"),
        )
        for text in texts
    ]
    left, right = col("one"), col("other")
    result_df = spark.createDataFrame(
        [*pairs, ("", ""), ("", "ab"), ("ab", "")], "one string, other string"
    ).select(
        within_edits(left, right, max_edits).alias("found"),
        (levenshtein(left, right) <= max_edits).alias("near"),
        passes_sketch_filter(
            bigram_parities(left), bigram_parities(right), max_edits
        ).alias("allowed"),
    )
    outcomes = {tuple(row) for row in result_df.collect()}
    assert (
        outcomes - {(False, False, False), (False, False, True)} == {(True, True, True)}
        and len(outcomes) > 1
    )


def test_shared_prefix_length(spark):
    pairs = [
        ("", "", 0),
        ("abc", "abc", 3),
        ("abc", "abcd", 3),
        ("xb", "ab", 0),
        ("é" * 1024 + "a", "é" * 1025, 1024),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string, n int")
    assert pairs_df.filter(
        shared_prefix_length(col("one"), col("other")) != col("n")
    ).isEmpty()


def test_sample_matches_brute_force_without_python_operators(spark, small_data):
    report_df = queries.deduplicated_lines(spark, small_data)
    assert bag(report_df.collect()) == brute_force_report(support.sample(small_data))
    assert not support.has_python_operator(report_df)


@pytest.mark.parametrize("max_edits, min_length", [(0, 1), (1, 1), (2, 20), (3, 5)])
def test_character_level_near_duplicates_match_brute_force(
    spark, max_edits, min_length
):
    rows = make_near_duplicate_documents(max_edits, 80, 5, "ab c😀")
    report_df = build_line_dedup_report(documents(spark, rows), max_edits, min_length)
    assert bag(report_df.collect()) == brute_force_report(rows, max_edits, min_length)


def test_splitting_oversized_buckets_preserves_matches(spark):
    rows = make_near_duplicate_documents(9, 4, 90, "abcdefg")
    report_df = build_line_dedup_report(
        documents(spark, rows), min_length=1, bucket_lines=12
    )
    assert bag(report_df.collect()) == brute_force_report(rows, min_length=1)


def test_deduplicates_boilerplate_shared_by_all_documents(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (
            n,
            f"Posted by member {rng.randrange(10**5)} in the general forum\nA common footer.",
        )
        for n in range(400)
    ]
    assert bag(
        build_line_dedup_report(documents(spark, rows), bucket_lines=60).collect()
    ) == brute_force_report(rows)


def test_word_edit_threshold_scales_with_line_length(spark):
    rows, expected = [], []
    for n_words, max_edits in [
        (9, 0),
        (10, 1),
        (29, 1),
        (30, 2),
        (110, 6),
        (2000, 100),
    ]:
        for n_edits in {max(max_edits, 1), max_edits + 1}:
            line = prose(len(rows), n_words)
            edit_positions = random.Random(n_words).sample(range(n_words), n_edits)
            edited = " ".join(
                "uncharacteristically" if i in edit_positions else word
                for i, word in enumerate(line.split())
            )
            expected.append((len(rows), int(n_edits <= max_edits)))
            rows.append((len(rows), f"{line}\n{edited}"))
    assert bag(
        build_line_dedup_report(documents(spark, rows))
        .select("doc_id", "n_near")
        .collect()
    ) == bag(expected)


@pytest.mark.parametrize("words_per_edit, bucket_lines", [(20, 256), (20, 2), (5, 256)])
def test_word_level_near_duplicates_match_brute_force(
    spark, as_if_large, words_per_edit, bucket_lines
):
    # The lines and their edits are synthetic.
    rng = random.Random(words_per_edit + bucket_lines)
    lines = []
    for n_words in [*range(1, 130), *[9, 10, 11, 29, 30, 31, 49, 50] * 8]:
        base_words = prose(len(lines), n_words).split()
        for _ in range(3):
            words = list(base_words)
            for _ in range(rng.randint(0, n_words // words_per_edit + 2)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 1)] = rng.choice(
                    [[], ["new"], [rng.choice(base_words)]]
                )
            lines.append(" ".join(words))
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    report_df = build_line_dedup_report(
        documents(spark, rows), 0, 1, bucket_lines, words_per_edit
    )
    assert bag(report_df.collect()) == brute_force_report(rows, 0, 1, words_per_edit)


def test_dissimilar_repetitive_pairs_are_pruned_before_alignment(spark, monkeypatch):
    # The synthetic lines have equal word counts, share a prefix and contain each word an even number of times.
    rows = [
        (n, " ".join(["buy"] * n + ["cheap"] * (400 - n))) for n in range(30, 400, 30)
    ]
    monkeypatch.setattr(
        word_edits,
        "within_word_edits",
        lambda *_: raise_error("A far pair").cast("boolean"),
    )
    assert bag(
        build_line_dedup_report(documents(spark, rows)).collect()
    ) == brute_force_report(rows)


def test_finds_all_repetitive_near_duplicates_in_oversized_buckets(spark):
    # The lines are synthetic.
    rng = random.Random(5)
    words = ["buy", "cheap", "tickets", "today"]
    lines = [
        "".join(f"{word} " * rng.randint(12, 20) for word in rng.sample(words, 3))
        for _ in range(200)
    ]
    rows = list(enumerate(lines))
    assert bag(
        build_line_dedup_report(documents(spark, rows), 0, 1, 4).collect()
    ) == brute_force_report(rows, 0, 1)


@pytest.fixture
def lookup_sizes(monkeypatch):
    sizes = []

    def spy_lookup_join(probe_df, index_df, join_keys, *args):
        if join_keys == ["bucket"]:
            sizes.append(probe_df.count())
        return lookup_join(probe_df, index_df, join_keys, *args)

    monkeypatch.setattr(word_edits, "lookup_join", spy_lookup_join)
    return sizes


@pytest.mark.parametrize(
    "stem", [prose(6, 60), "buy " * 20 + "cheap " * 40], ids=["prose", "repetitive"]
)
def test_large_near_duplicate_cluster_probes_only_edited_words(
    spark, lookup_sizes, stem
):
    # The paragraphs and the edits to their copies are synthetic.
    rng, rows = random.Random(6), []
    for doc_id in range(90):
        edit_positions = rng.sample(range(60), rng.randint(0, 5))
        words = [
            f"new{rng.randrange(9)}" if i in edit_positions else word
            for i, word in enumerate(stem.split())
        ]
        rows.append((doc_id, " ".join(words)))
    assert bag(
        build_line_dedup_report(documents(spark, rows), bucket_lines=8).collect()
    ) == brute_force_report(rows)
    assert max(lookup_sizes) < 10 * len(rows)


def test_staged_line_hashes_are_deleted_before_comparing_candidates(spark, monkeypatch):
    staged_paths, remaining_paths = [], []

    def record_staged_paths(hashed_df, *args):
        staged_paths.extend(hashed_df.inputFiles())
        return word_edits.sharing_a_run(hashed_df, *args)

    def record_remaining_paths(*args):
        remaining_paths.extend(
            path for path in staged_paths if files.exists(spark, path)
        )
        return word_edits.near_by_words(*args)

    monkeypatch.setattr(line_dedup, "sharing_a_run", record_staged_paths)
    monkeypatch.setattr(line_dedup, "near_by_words", record_remaining_paths)
    rows = [(1, prose(1, 30)), (2, prose(1, 30) + "!")]
    assert bag(
        build_line_dedup_report(documents(spark, rows)).collect()
    ) == brute_force_report(rows)
    assert staged_paths and not remaining_paths


@pytest.mark.parametrize("spacing", [1, -(2**20) - 1, 2**40])
def test_word_comparison_uses_all_hash_bits(spark, spacing):
    line, *variants = (
        [int(word) * spacing for word in words]
        for words in ("123456", "23457", "23465")
    )
    match_cols = [
        word_edits.within_word_edits(col("one"), col("other"), lit(max_edits))
        for max_edits in (2, 3)
    ]
    pairs_df = spark.createDataFrame(
        [(line, variant) for variant in variants], "one array<long>, other array<long>"
    )
    assert [tuple(row) for row in pairs_df.select(*match_cols).collect()] == [
        (True, True),
        (False, True),
    ]


def test_deleting_two_spaces_yields_near_duplicate_at_every_length(spark):
    rows = []
    for n_words in range(8, 90):
        words = prose(n_words, n_words).split()
        pair = [
            " ".join(words),
            " ".join(["".join(words[:2]), *words[2:-2], "".join(words[-2:])]),
        ]
        rows.append((n_words, "\n".join(pair)))
    assert {
        row.n_near for row in build_line_dedup_report(documents(spark, rows)).collect()
    } == {1}


def test_segment_offset_differences_cover_every_shift():
    for max_shift in range(40):
        offsets = segment_offsets(max_shift)
        assert {abs(a - b) for a in offsets for b in offsets} == set(
            range(max_shift + 1)
        )


def test_hash_count_per_line_is_bounded(spark, monkeypatch):
    n_hashes = {}

    def record_hash_counts(hashed_df, *args):
        for row in hashed_df.collect():
            n_hashes[row.place.key] = sum(
                len(value) for value in row if isinstance(value, list)
            )
        return word_edits.sharing_a_run(hashed_df, *args)

    monkeypatch.setattr(line_dedup, "sharing_a_run", record_hash_counts)
    build_line_dedup_report(
        documents(
            spark, [(n_words, prose(n_words, n_words)) for n_words in (20, 60, 200)]
        )
    )
    assert n_hashes[20] <= 10 and n_hashes[60] <= 14 and n_hashes[200] <= 30


@pytest.mark.parametrize("max_edits, min_length", [(1, 1), (2, 20), (5, 9)])
def test_lines_within_edit_distance_share_a_segment_hash(spark, max_edits, min_length):
    # The lines and their edits are synthetic. All characters within an original line are distinct.
    rng = random.Random(max_edits)
    lines = [
        "".join(map(chr, range(start, start + n)))
        for start in (33, 0x1F600)
        for n in range(min_length, 70)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, max_edits, "xé")) for line in lines * 60
    ]
    pairs_df = spark.createDataFrame(
        [pair for pair in pairs if len(pair[1]) >= min_length],
        "one string, other string",
    )
    hash_cols = [
        line_dedup._segment_hashes(col(name), length(name), max_edits, min_length)
        for name in pairs_df.columns
    ]
    assert all(
        overlaps for [overlaps] in pairs_df.select(arrays_overlap(*hash_cols)).collect()
    )


@pytest.mark.parametrize("words_per_edit", [4, 7, 20])
def test_near_duplicates_share_an_ngram_hash_at_any_word_shift(spark, words_per_edit):
    # The lines and their edits are synthetic. Evenly spaced edits alter the most segments.
    rng, pairs = random.Random(words_per_edit), []
    for n_edits in [*range(1, 21)] * 150:
        line = [str(i) for i in range(n_edits * words_per_edit - words_per_edit // 2)]
        gap, n_front = rng.uniform(0.25, 0.7) * words_per_edit, rng.randint(
            n_edits // 2, n_edits // 2 + 1
        )
        front_positions = [int((i + 0.5) * gap) for i in range(n_front)]
        back_positions = [
            len(line) - int((i + 0.5) * gap) for i in range(n_edits - n_front)
        ]
        edited = list(line)
        for pos in sorted(front_positions + back_positions, reverse=True):
            edited.insert(pos, "new")
        pairs.append((line, edited))
    pairs_df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    hash_cols = [
        word_edits.word_ngram_hashes(col(name), words_per_edit)
        for name in pairs_df.columns
    ]
    assert all(
        overlaps for [overlaps] in pairs_df.select(arrays_overlap(*hash_cols)).collect()
    )


def test_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (9006, "y" + "x" * 199_998 + "y"),
        (9007, "\n\nOne\r\n \nOne\n"),
    ]
    report_df = build_line_dedup_report(
        support.with_conflicting_columns(documents(spark, rows))
    )
    assert bag(report_df.collect()) == brute_force_report(rows)


def test_removes_duplicate_lines_and_drops_emptied_documents(spark):
    first, second = prose(1, 9), prose(2, 9)
    rows = [
        (1, first),
        (1, first),
        (2, f"{first}!\n\n{second}"),
        (3, second[1:]),
        (4, None),
        (5, ""),
    ]
    docs_df = support.with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    deduped_df = drop_duplicate_lines(docs_df)
    assert support.assert_columns_preserved(deduped_df, docs_df) == [
        (1, first),
        (2, f"\n{second}"),
        (4, None),
        (5, ""),
    ]
    assert deduped_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_empty_table(spark):
    assert build_line_dedup_report(documents(spark, [])).collect() == []
