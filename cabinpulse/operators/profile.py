"""Column profiling statistics. Null and NaN are treated as missing throughout."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union,
    isnull,
    lit,
    stddev_samp,
    when,
)
from pyspark.sql.types import IntegralType

from cabinpulse.functions.columns import nan_to_null, quoted
from cabinpulse.operators.ordering import with_running_totals
from cabinpulse.operators.quantiles import QUARTILES, exact_summary
from cabinpulse.operators.reshape import (
    melt_with_column_index,
    aggregate_per_column,
    value_counts,
    fill_missing_column_summaries,
)
from cabinpulse.schema import DOUBLE, LONG, TEXT
from cabinpulse.scratch import checkpoint

STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")

# Columns with more distinct values than this are binned in histograms.
MAX_CHARTED_VALUES = 50
CHART_BINS = 30


def compute_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max of ``value`` per group. Supports streaming."""
    return df.groupBy(*keys).agg(
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_missing"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_values``, mean, standard deviation, min, max and exact quartiles, one row per column."""
    summary = exact_summary(melt_with_column_index(df, columns, DOUBLE), ["column_no"])
    full_summary = fill_missing_column_summaries(summary, columns, counts=["n_values"])
    return full_summary.select(
        "column_name",
        lit(df.count()).cast(LONG).alias("n_rows"),
        "n_values",
        *STATISTICS,
    )


def approx_describe(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 8192
) -> DataFrame:
    """Summarise columns in one pass using KLL sketches. Quartile rank error is about 0.03% at the default size."""
    numeric_df = nan_to_null(df).selectExpr(
        *[f"double({name}) AS {name}" for name in map(quoted, columns)]
    )
    sketch_sql = f"kll_sketch_agg_double({{}}, {sketch_size})"
    summary = aggregate_per_column(
        numeric_df,
        columns,
        n_values="count({})",
        mean="avg({})",
        min_value="min({})",
        max_value="max({})",
        sketch=sketch_sql,
    )
    quartiles = [
        f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {knot / 4}D), NULL) AS {name}"
        for knot, name in enumerate(QUARTILES, 1)
    ]
    return summary.selectExpr(
        "column_name", "n_values", "mean", "min_value", *quartiles, "max_value"
    )


def count_missing_and_distinct(df: DataFrame) -> DataFrame:
    """Compute exact missing and distinct counts for each column.

    Columns are batched by data type and counted in that type, so 64-bit ids lose no precision to a cast.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[
            LONG if isinstance(field.dataType, IntegralType) else field.dataType
        ].append(field.name)
    counts_per_type = [
        value_counts(df, names, data_type).selectExpr(
            "column_name", "value IS NULL AS missing", "n"
        )
        for data_type, names in columns_by_type.items()
    ]
    summary = (
        reduce(DataFrame.unionByName, counts_per_type)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(col("missing"), col("n"))).alias("n_missing"),
            count_if(~col("missing")).alias("n_distinct"),
        )
    )
    full_summary = fill_missing_column_summaries(
        summary, df.columns, counts=["n_rows", "n_missing", "n_distinct"]
    )
    return full_summary.selectExpr(
        "column_name",
        "n_rows",
        "n_missing",
        "n_missing > 0 AS any_missing",
        "n_distinct",
    )


def approx_distinct(df: DataFrame, register_bits: int = 15) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog. The default relative error is about 0.6%."""
    hashes = nan_to_null(df).selectExpr(
        *[
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in map(quoted, df.columns)
        ]
    )
    summary = aggregate_per_column(
        hashes,
        df.columns,
        n_values="count({})",
        sketch=f"hll_sketch_agg({{}}, {register_bits})",
    )
    # An unmerged sketch's estimate depends on input order. A union with itself removes that dependence.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return summary.select("column_name", "n_values", estimate.alias("approx_distinct"))


def compute_category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category's count, share of its column's non-null values, and position in code point order."""
    counts = (
        value_counts(df, columns, TEXT)
        .filter("value IS NOT NULL")
        .withColumn("one", lit(1))
    )
    return with_running_totals(
        counts, ["column_name"], ["value"], ["n", "one"]
    ).selectExpr(
        "column_name",
        "value AS category",
        "int(one_upto) AS position",
        "n AS n_rows",
        "n / n_total AS share",
    )


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    max_values: int = MAX_CHARTED_VALUES,
    n_bins: int = CHART_BINS,
) -> DataFrame:
    """Compute a histogram for each column.

    Columns with up to ``max_values`` distinct values get one bar per value; others get ``n_bins`` equal-width
    bins. Bins are right-closed, the first includes the minimum, and empty bins are included.
    """
    counts = checkpoint(
        value_counts(df, columns, DOUBLE)
        .filter("value IS NOT NULL")
        .withColumnRenamed("n", "n_rows")
    )
    ranges = counts.groupBy("column_name").agg(
        F.min("value").alias("least"),
        (F.max("value") - F.min("value")).alias("span"),
        (count("*") > max_values).alias("binned"),
    )
    counts_with_ranges = counts.join(broadcast(ranges), "column_name")

    position_sql = "row_number() OVER (PARTITION BY column_name ORDER BY value)"
    value_bars = counts_with_ranges.filter("NOT binned").selectExpr(
        "column_name",
        f"{position_sql} AS position",
        "'value' AS kind",
        "value AS low",
        "value AS high",
        "n_rows",
    )
    binned_counts = counts_with_ranges.filter("binned").withColumn(
        "position",
        expr(
            f"int(least(greatest(ceil({n_bins} * (value - least) / span), 1), {n_bins}))"
        ),
    )
    empty_bins = ranges.filter("binned").selectExpr(
        "*", f"explode(sequence(1, {n_bins})) AS position", "0L AS n_rows"
    )
    bins = (
        binned_counts.drop("value")
        .unionByName(empty_bins)
        .groupBy("column_name", "position", "least", "span")
        .agg(F.sum("n_rows").alias("n_rows"))
        .selectExpr(
            "column_name",
            "position",
            "'bin' AS kind",
            f"least + (position - 1) * span / {n_bins} AS low",
            f"least + position * span / {n_bins} AS high",
            "n_rows",
        )
    )
    return value_bars.unionByName(bins)
