"""Reproducible random assignment of rows to splits and folds of exact sizes."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when

from cabinpulse.config import SplitParams
from cabinpulse.functions.columns import named, require_columns
from cabinpulse.functions.randomness import random_bits, uniform
from cabinpulse.operators.ordering import with_row_number
from cabinpulse.schema import ROW_ID, SPLIT
from cabinpulse.sizing import collect_at_most

MAX_CLASSES = 100
_BUCKET_BITS = 10

ClassCounts = Mapping[Hashable, int]
# Row counts per class for each part (a split or fold), in assignment order.
Quotas = Mapping[str | int, ClassCounts]


def filter_split(splits_df: DataFrame, split_name: str) -> DataFrame:
    """Return the 'train', 'val' or 'test' rows. Partition pruning applies if the table is partitioned by split."""
    return splits_df.filter(col(SPLIT) == split_name)


def get_feature_columns(splits_df: DataFrame, target: str) -> list[str]:
    """Return all column names except the target, row ID and split columns."""
    return [name for name in splits_df.columns if name not in (target, ROW_ID, SPLIT)]


def allocate_by_largest_remainder(
    counts: ClassCounts, size: int
) -> dict[Hashable, int]:
    """Allocate ``size`` rows across classes in proportion to their counts. Ties go to the earlier class."""
    total = sum(counts.values())
    if total == 0:
        return dict.fromkeys(counts, 0)
    allocation = {label: size * n // total for label, n in counts.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: -(size * counts[label] % total)
    )
    for label in labels_by_remainder[: size - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def compute_split_sizes(n_rows: int, params: SplitParams) -> dict[str, int]:
    """Compute the row counts for train, val and test. Holdout and test sizes are rounded up."""
    # Use exact fractions: in binary floating point 0.55 * 100 exceeds 55 and would be rounded up.
    n_holdout = math.ceil(Fraction(str(params.holdout_share)) * n_rows)
    n_test = math.ceil(Fraction(str(params.test_share)) * n_holdout)
    return {"train": n_rows - n_holdout, "val": n_holdout - n_test, "test": n_test}


def compute_split_quotas(counts: ClassCounts, params: SplitParams) -> Quotas:
    """Compute the per-class row counts for train, val and test."""
    rare_labels = [label for label, n in counts.items() if n < 2]
    if rare_labels:
        raise ValueError(
            f"Cannot stratify: labels {rare_labels} have fewer than two rows"
        )
    sizes = compute_split_sizes(sum(counts.values()), params)
    train = allocate_by_largest_remainder(counts, sizes["train"])
    holdout = {label: counts[label] - train[label] for label in counts}
    val = allocate_by_largest_remainder(holdout, sizes["val"])
    return {
        "train": train,
        "val": val,
        "test": {label: holdout[label] - val[label] for label in counts},
    }


def compute_fold_quotas(counts: ClassCounts, n_folds: int) -> Quotas:
    """Divide each class evenly across folds. Remainders are assigned round-robin, continuing across classes."""
    quotas = {fold: {} for fold in range(n_folds)}
    next_fold = 0
    for label, n in counts.items():
        base_size, remainder = divmod(n, n_folds)
        for fold in quotas:
            quotas[fold][label] = base_size + ((fold - next_fold) % n_folds < remainder)
        next_fold += remainder
    return quotas


def stratified_split(
    df: DataFrame, target: str, key: str, params: SplitParams = SplitParams()
) -> DataFrame:
    """Add ``split_name``, assigning rows to train, val and test splits of exact sizes, stratified by ``target``."""
    return assign_by_quota(
        df,
        target,
        key,
        lambda counts: compute_split_quotas(counts, params),
        params.seed,
        SPLIT,
    )


def stratified_folds(
    df: DataFrame, target: str, key: str, n_folds: int, seed: int
) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, both overall and within each class."""
    return assign_by_quota(
        df,
        target,
        key,
        lambda counts: compute_fold_quotas(counts, n_folds),
        seed,
        "fold",
    )


def stable_split_name(key: Column, params: SplitParams = SplitParams()) -> Column:
    """Assign a split by hashing the key. Sizes are approximate, but adding rows never reassigns existing ones."""
    random_value = uniform(key, params.seed, "stable split")
    train_share = 1 - params.holdout_share
    val_end = 1 - params.holdout_share * params.test_share
    return (
        when(random_value < train_share, "train")
        .when(random_value < val_end, "val")
        .otherwise("test")
    )


def random_fold(key: Column, n_folds: int, seed: int, salt: str = "fold") -> Column:
    """Assign a fold by hashing the key. Folds are roughly equal in size, and no extra scan is needed."""
    return (uniform(key, seed, salt) * n_folds).cast("int")


class _SplitBoundary(NamedTuple):
    """The inclusive upper bound of a split or fold within one class: row ``position`` of ``bucket``."""

    label: Hashable
    part: str | int
    bucket: int
    position: int


def assign_by_quota(
    df: DataFrame,
    target: str,
    key: str,
    quota_fn: Callable[[ClassCounts], Quotas],
    seed: int,
    output_column: str,
) -> DataFrame:
    """Order each class by a hash of ``key`` and divide it into parts of the exact sizes returned by ``quota_fn``.

    To avoid sorting a whole class, rows are bucketed by their leading hash bits and counted per class and
    bucket. Only the few buckets that contain a boundary are ranked; all other rows are assigned without a
    shuffle. ``df`` is scanned three times, so persist it first if it is expensive to compute.
    """
    require_columns(df, [target], "Target column")
    label = named(target)
    key_hash = random_bits(named(key), seed, output_column)
    bucket = col("_bucket")
    bucketed_df = df.withColumn(
        "_bucket", shiftrightunsigned(key_hash, 64 - _BUCKET_BITS)
    )

    counts_by_class = _count_rows_per_bucket(bucketed_df, label)
    quotas = quota_fn(
        {
            value: sum(bucket_counts.values())
            for value, bucket_counts in counts_by_class.items()
        }
    )
    *leading_parts, last_part = quotas
    boundaries = [
        _find_split_boundary(value, part, end_rank, bucket_counts)
        for value, bucket_counts in counts_by_class.items()
        for part, end_rank in zip(
            leading_parts, accumulate(quotas[part][value] for part in leading_parts)
        )
    ]

    in_boundary_bucket, part = lit(False), lit(last_part)
    for boundary in reversed(boundaries):
        in_class = label.eqNullSafe(boundary.label)
        in_boundary_bucket |= in_class & (bucket == boundary.bucket)
        within_boundary = (bucket < boundary.bucket) | (
            (bucket == boundary.bucket) & (col("_position") <= boundary.position)
        )
        part = when(in_class & within_boundary, boundary.part).otherwise(part)

    ranked_df = with_row_number(
        bucketed_df.filter(in_boundary_bucket),
        [target, "_bucket"],
        [key_hash, *map(named, df.columns)],
        "_position",
    )
    combined_df = bucketed_df.filter(~in_boundary_bucket).unionByName(
        ranked_df, allowMissingColumns=True
    )
    return combined_df.withColumn(output_column, part).drop("_bucket", "_position")


def _count_rows_per_bucket(
    bucketed_df: DataFrame, label: Column
) -> dict[Hashable, dict[int, int]]:
    """Count rows per class and bucket, with both levels sorted in ascending order."""
    counts_df = bucketed_df.groupBy(label.alias("label"), "_bucket").count()
    records = collect_at_most(
        counts_df, MAX_CLASSES << _BUCKET_BITS, "buckets: too many classes"
    ).to_pylist()
    counts_by_class = defaultdict(dict)
    for record in sorted(
        records,
        key=lambda record: (
            record["label"] is None,
            record["label"],
            record["_bucket"],
        ),
    ):
        counts_by_class[record["label"]][record["_bucket"]] = record["count"]
    if len(counts_by_class) > MAX_CLASSES:
        raise ValueError(
            f"Cannot stratify by a target with more than {MAX_CLASSES} classes"
        )
    return counts_by_class


def _find_split_boundary(
    label: Hashable, part: str | int, end_rank: int, counts: Mapping[int, int]
) -> _SplitBoundary:
    bucket, running_total = next(
        (bucket, total)
        for bucket, total in zip(counts, accumulate(counts.values()))
        if total >= end_rank
    )
    return _SplitBoundary(
        label, part, bucket, end_rank - (running_total - counts[bucket])
    )
