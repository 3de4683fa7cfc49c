"""Exact quantiles for groups of any size, without a full sort or shuffle of their values.

The built-in ``percentile`` holds all distinct values of a group in one task. Here, a first pass
counts values in narrow, ordered buckets to locate the bucket containing each target rank.
A bucket with one distinct value resolves the rank directly. Only values in the remaining target
buckets are read again and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    isnan,
    least,
    lit,
    signum,
    sqrt,
    struct,
    var_pop,
    when,
)

from cabinpulse.operators.ordering import with_running_totals
from cabinpulse.scratch import checkpoint
from cabinpulse.sizing import rows_per_task

QUARTILES = ("q25", "q50", "q75")

# Buckets have equal width on an eighth-root scale: integers up to about 1,200 each get their own
# bucket, and a fixed number of buckets covers all 64-bit integers.
_BUCKETS_PER_UNIT = 4096
_MAX_BUCKET = 2**20


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], n_parts: int, weight: str | None = None
) -> DataFrame:
    """Compute the quantiles that split each group's ``value`` column into ``n_parts`` equal parts.

    Returns the keys, ``knot`` and ``knot_value``: the quantile at ``knot / n_parts``, linearly
    interpolated between the sorted values. Null and NaN are ignored, and groups without values are
    omitted. ``weight`` names an optional frequency weight column. ``df`` may be scanned twice,
    so materialise it first if it is expensive to compute.
    """
    bucketed = _assign_buckets(df, keys, weight)
    return _compute_knots(bucketed, _aggregate_buckets(bucketed, keys), keys, n_parts)


def exact_quartiles(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the keys, ``q25``, ``q50`` and ``q75`` for each group with non-missing values."""
    return _pivot_quartiles(exact_quantiles(df, keys, 4, weight), keys)


def exact_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``exact_quartiles`` plus ``n_values``, ``mean``, sample ``std``, ``min_value`` and ``max_value``.

    The extra statistics are merged from the bucket aggregates, so they need no additional scan.
    The variance combines the within-bucket and between-bucket variance.
    """
    bucketed = _assign_buckets(df, keys)
    bucket_moments = avg("value").alias("centre"), var_pop("value").alias("spread")
    bucket_stats = checkpoint(_aggregate_buckets(bucketed, keys, *bucket_moments))
    mean = expr("sum(n * centre)").over(Window.partitionBy(*keys)) / col("n_total")
    quartiles = _pivot_quartiles(_compute_knots(bucketed, bucket_stats, keys, 4), keys)
    combined = bucket_stats.withColumn("mean", mean).unionByName(
        quartiles, allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        F.sum("n").alias("n_values"),
        F.max("mean").alias("mean"),
        expr(
            "sqrt(try_divide(sum(n * (spread + pow(centre - mean, 2))), sum(n) - 1)) AS std"
        ),
        F.min("least").alias("min_value"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.max("greatest").alias("max_value"),
    )


def exact_median(df: DataFrame, column: str, weight: str | None = None) -> float | None:
    """Return the median of a column's non-missing values, or None if there are none."""
    median_rows = exact_quantiles(
        df.withColumn("value", col(column)), [], 2, weight
    ).collect()
    return median_rows[0]["knot_value"] if median_rows else None


def bucketed_quantiles(df: DataFrame, keys: Sequence[str], n_parts: int) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass, using the maximum of the bucket containing each target rank.

    Unlike the built-in sketch, the result does not depend on row order or partitioning.
    """
    target_ranks = _explode_target_ranks(
        _aggregate_buckets(_assign_buckets(df, keys), keys), n_parts, inner_only=True
    )
    return target_ranks.groupBy(*keys, "knot").agg(
        F.min("greatest").alias("knot_value")
    )


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], n_parts: int
) -> DataFrame:
    """Compute exact knots 0 to ``n_parts`` from each ``value``'s count ``n`` and its ``with_running_totals`` columns."""
    return _interpolate(_explode_target_ranks(counts, n_parts, inner_only=False), keys)


def _compute_knots(
    bucketed: DataFrame, bucket_stats: DataFrame, keys: Sequence[str], n_parts: int
) -> DataFrame:
    target_ranks = checkpoint(
        _explode_target_ranks(bucket_stats, n_parts, inner_only=True)
    )
    rank_values = target_ranks.filter("least = greatest").withColumnRenamed(
        "least", "value"
    )
    unresolved = target_ranks.filter("least < greatest")
    if n_unresolved := unresolved.count():
        resolved = _find_values_at_ranks(
            bucketed,
            unresolved,
            keys,
            few=n_unresolved <= rows_per_task(bucketed.sparkSession),
        )
        rank_values = rank_values.unionByName(resolved, allowMissingColumns=True)
    return _interpolate(rank_values, keys)


def _pivot_quartiles(knots: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = [
        F.max(when(col("knot") == k, col("knot_value"))).alias(q)
        for k, q in enumerate(QUARTILES, 1)
    ]
    return knots.groupBy(*keys).agg(*columns)


def _assign_buckets(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    value = col("value").cast("double")
    return df.filter(value.isNotNull() & ~isnan(value)).select(
        *keys,
        value.alias("value"),
        _bucket(value).alias("bucket"),
        (col(weight) if weight else lit(1)).alias("n"),
    )


def _bucket(value: Column) -> Column:
    """Map values to monotonically non-decreasing bucket ids. Square roots, unlike logarithms, always preserve order."""
    eighth_root = sqrt(sqrt(sqrt(F.abs(value))))
    return (
        signum(value) * least(eighth_root * _BUCKETS_PER_UNIT, lit(_MAX_BUCKET))
    ).cast("int")


def _aggregate_buckets(
    bucketed: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    bucket_stats = bucketed.groupBy(*keys, "bucket").agg(
        F.sum("n").alias("n"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        *aggregates,
    )
    # The bucket count is bounded, so each window partition always fits in one task.
    window = Window.partitionBy(*keys)
    return bucket_stats.withColumns(
        {
            "n_upto": F.sum("n").over(window.orderBy("bucket")),
            "n_total": F.sum("n").over(window),
        }
    )


def _explode_target_ranks(
    counts: DataFrame, n_parts: int, inner_only: bool
) -> DataFrame:
    """Explode each row into the ``knot`` and ``rank`` pairs it covers, where ``rank`` indexes the row's ``n`` values."""
    # Knot k is at rank k * last / n_parts within its group. Integer arithmetic keeps this exact.
    candidate_knots_sql = (
        f"sequence(greatest((before - 1) * {n_parts} div greatest(last, 1), 0),"
        f" least(n_upto * {n_parts} div greatest(last, 1), {n_parts}))"
    )
    bounding_ranks_sql = f"sequence(knot * last div {n_parts}, (knot * last + {n_parts - 1}) div {n_parts})"
    return (
        counts.selectExpr("*", "n_upto - n AS before", "n_total - 1 AS last")
        .selectExpr("*", f"explode({candidate_knots_sql}) AS knot")
        .filter(f"knot > 0 AND knot < {n_parts}" if inner_only else "true")
        .selectExpr("*", f"explode({bounding_ranks_sql}) AS rank")
        .filter("rank >= before AND rank < n_upto")
        .selectExpr(
            *counts.columns,
            "int(knot) AS knot",
            "rank - before AS rank",
            f"knot * last % {n_parts} / {n_parts} AS fraction",
        )
    )


def _find_values_at_ranks(
    bucketed: DataFrame, target_ranks: DataFrame, keys: Sequence[str], few: bool
) -> DataFrame:
    """Find the value at each target rank by sorting the distinct values in its bucket."""
    join_key = struct(*keys, "bucket").alias("place")
    ranks_by_bucket = target_ranks.groupBy(join_key).agg(
        collect_list(struct("knot", "rank", "fraction")).alias("asked")
    )
    if few:
        ranks_by_bucket = broadcast(ranks_by_bucket)
        bucketed = bucketed.join(
            broadcast(target_ranks.select("bucket")), "bucket", "left_semi"
        )
    else:
        ranks_by_bucket = checkpoint(ranks_by_bucket)
    counts = (
        bucketed.groupBy(*keys, "bucket", "value")
        .agg(F.sum("n").alias("n"))
        .select(join_key, "value", "n")
    )
    running_counts = with_running_totals(
        counts.join(ranks_by_bucket, "place", "left_semi"), ["place"], ["value"], ["n"]
    )
    matching_ranks = expr(
        "filter(asked, ask -> ask.rank >= n_upto - n AND ask.rank < n_upto)"
    )
    return running_counts.join(ranks_by_bucket, "place").select(
        "place.*", "value", inline(matching_ranks)
    )


def _interpolate(rank_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    low, high = F.min("value"), F.max("value")
    interpolated = when(low == high, low).otherwise(
        least(low + F.max("fraction") * (high - low), high)
    )
    return rank_values.groupBy(*keys, "knot").agg(interpolated.alias("knot_value"))
