"""Quality metrics for synthetic data. Scores range from 0 to 1; an exact copy of the real table scores 1."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import combinations
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.functions.columns import (
    array_literal,
    is_complete,
    named,
    nan_to_null,
    quoted,
    require_columns,
)
from cabinpulse.functions.statistics import correlation
from cabinpulse.functions.times import temporal_to_numeric
from cabinpulse.operators.ordering import with_running_totals
from cabinpulse.operators.reshape import (
    melt_with_column_index,
    fill_missing_column_summaries,
)
from cabinpulse.schema import DOUBLE, INT, LONG, TEXT, build_schema
from cabinpulse.sizing import create_local_dataframe
from cabinpulse.synthesis.roles import CATEGORICAL, ID, NUMERICAL, ColumnRoles

SCORES = (
    "validity",
    "diagnostic_score",
    "column_shapes",
    "pair_trends",
    "quality_score",
)

# Number of equal-width bins, over the real data's range, for a numerical column paired with a categorical one.
PAIR_BINS = 10

_SOURCE_COUNT_COLUMNS = ("n_real", "n_synthetic")


class _ComparisonStats(NamedTuple):
    """Row counts of both tables and the (min, max) of each numerical column in the real table."""

    n_real: int
    n_synthetic: int
    ranges: dict[str, tuple[float | None, float | None]]


class QualityEvaluator:
    """Compare a synthetic table with the real one, ignoring rows with a null or NaN in any evaluated column."""

    def __init__(self, real: DataFrame, synthetic: DataFrame, roles: ColumnRoles):
        self._judged = eval_columns = [*roles.columns, *roles.ids]
        require_columns(real, eval_columns, "Real column")
        require_columns(synthetic, eval_columns, "Synthetic column")
        real_fields = set(real.dtypes)
        synthetic_fields = set(synthetic.dtypes)
        if mismatched_columns := sorted(
            name for name, _ in real_fields - synthetic_fields if name in eval_columns
        ):
            raise ValueError(
                f"The real and the synthetic table have different types in {mismatched_columns}"
            )
        self.structure = len(real_fields & synthetic_fields) / len(
            real_fields | synthetic_fields
        )
        self.spark, self.roles = real.sparkSession, roles

        columns = [named(name) for name in eval_columns]
        combined_df = real.select(*columns, lit(True).alias("_real")).union(
            synthetic.select(*columns, lit(False))
        )
        self._keyed_rows = temporal_to_numeric(nan_to_null(combined_df)).filter(
            is_complete(eval_columns)
        )
        self._rows = self._keyed_rows.drop(*roles.ids)

    @cached_property
    def extent(self) -> _ComparisonStats:
        ranges = [
            array(F.min(named(name)), F.max(named(name)))
            for name in self.roles.numerical
        ]
        summaries = self._rows.groupBy("_real").agg(count("*"), *ranges).collect()
        by_source = {is_real: summary for is_real, *summary in summaries}
        n_real, *real_ranges = by_source.get(True, [0, *[(None, None)] * len(ranges)])
        return _ComparisonStats(
            n_real,
            by_source.get(False, [0])[0],
            dict(zip(self.roles.numerical, real_ranges)),
        )

    def validity(self) -> DataFrame:
        """Return the fraction of valid synthetic values per column.

        Numerical values must be within the real range, categories must occur in the real data, and IDs must be unique.
        """
        in_range = {
            name: named(name).between(*bounds).cast("int")
            for name, bounds in self.extent.ranges.items()
        }
        numerical = melt_with_column_index(
            self._rows.filter("NOT _real").withColumns(in_range),
            self.roles.numerical,
            LONG,
        )
        categorical = (
            self._category_counts()
            .filter("n_real > 0")
            .select("column_no", "n_synthetic")
        )
        ids = melt_with_column_index(
            self._keyed_rows.filter("NOT _real"), self.roles.ids, TEXT
        ).distinct()
        id_counts = ids.select(
            col("column_no") + len(self.roles.columns), lit(1)
        ).filter(lit(bool(self.roles.ids)))
        totals = (
            numerical.union(categorical)
            .union(id_counts)
            .groupBy("column_no")
            .agg(F.sum("value").alias("n_valid"))
        )
        n_rows = lit(self.extent.n_synthetic).cast("long")
        is_id = col("column_name").isin(list(self.roles.ids))
        role = when(is_id, ID).otherwise(self._by_role(NUMERICAL, CATEGORICAL))
        return fill_missing_column_summaries(
            totals, self._judged, counts=["n_valid"]
        ).select(
            "column_name",
            role.alias("role"),
            n_rows.alias("n_rows"),
            "n_valid",
            try_divide("n_valid", n_rows).alias("score"),
        )

    def diagnosis(self) -> DataFrame:
        """Return ``validity`` plus ``structure`` and ``diagnostic_score``, the average of it and mean validity."""
        validity = self.validity()
        records = [row.asDict() for row in validity.collect()]
        scores = [record["score"] for record in records if record["score"] is not None]
        diagnostic_score = lit(
            fmean([fmean(scores), self.structure]) if scores else None
        ).cast("double")
        score_columns = {
            "structure": lit(self.structure),
            "diagnostic_score": diagnostic_score,
        }
        return create_local_dataframe(self.spark, records, validity.schema).withColumns(
            score_columns
        )

    def shapes(self) -> DataFrame:
        """Score each column as 1 minus the Kolmogorov-Smirnov (numerical) or total variation (categorical) distance."""
        value_counts = _count_by_source(
            melt_with_column_index(self._rows, self.roles.numerical, DOUBLE, ["_real"])
        )
        cumulative_counts = with_running_totals(
            value_counts, ["column_no"], ["value"], _SOURCE_COUNT_COLUMNS
        )
        cdf_diff = "abs(try_divide(n_real_upto, n_real_total) - try_divide(n_synthetic_upto, n_synthetic_total))"
        ks_scores = cumulative_counts.groupBy("column_no").agg(
            expr(f"1 - max({cdf_diff}) AS score")
        )
        tv_scores = (
            self._category_counts()
            .groupBy("column_no")
            .agg(self._overlap().alias("score"))
        )
        return fill_missing_column_summaries(
            ks_scores.union(tv_scores), self.roles.columns
        ).select(
            "column_name",
            self._by_role("ks", "tv").alias("metric"),
            lit(self.extent.n_real).cast("long").alias("n_real"),
            lit(self.extent.n_synthetic).cast("long").alias("n_synthetic"),
            "score",
        )

    def approx_shapes(self, n_quantiles: int = 1000) -> DataFrame:
        """Approximate the numerical ``shapes`` scores to within 3 / ``n_quantiles``.

        Runs in a single pass and shuffles only quantile sketches.
        """
        midpoints = array_literal(
            [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "double"
        )
        sketches = (
            melt_with_column_index(self._rows, self.roles.numerical, DOUBLE, ["_real"])
            .groupBy("column_no", "_real")
            .agg(
                count("*").alias("n"),
                percentile_approx("value", midpoints, n_quantiles).alias("knots"),
            )
        )
        rank_diff = F.sum(expr("if(_real, 1, -1)")).over(
            Window.partitionBy("column_no").orderBy("knot")
        )
        knots = sketches.select(
            "column_no", "_real", "n", explode("knots").alias("knot")
        ).withColumn("lead", rank_diff)
        summary = knots.groupBy("column_no").agg(
            expr("max(n) FILTER (WHERE _real) AS n_real"),
            expr("max(n) FILTER (WHERE NOT _real) AS n_synthetic"),
            expr(
                f"if(min(_real) < max(_real), 1 - max(abs(lead)) / {n_quantiles}, NULL) AS approx_score"
            ),
        )
        return fill_missing_column_summaries(
            summary, self.roles.numerical, counts=_SOURCE_COUNT_COLUMNS
        )

    def correlations(self) -> DataFrame:
        """Return the real and synthetic Pearson correlations for each pair of numerical columns.

        The score is 1 minus half their absolute difference.
        """
        pairs = list(combinations(sorted(self.roles.numerical), 2))
        coefficients = array(*[correlation(named(a), named(b)) for a, b in pairs]).cast(
            "array<double>"
        )
        by_source = self._rows.groupBy("_real").agg(coefficients.alias("found"))
        by_pair = (
            by_source.select("_real", posexplode("found").alias("pair", "correlation"))
            .groupBy("pair")
            .agg(
                expr("max(correlation) FILTER (WHERE _real) AS real_correlation"),
                expr(
                    "max(correlation) FILTER (WHERE NOT _real) AS synthetic_correlation"
                ),
            )
        )
        score = expr("1 - abs(real_correlation - synthetic_correlation) / 2")
        return self._with_pair_names(by_pair, pairs).withColumn("score", score)

    def contingencies(self) -> DataFrame:
        """Score each pair with a categorical column as 1 minus the total variation distance of its joint distributions.

        Rows are pre-aggregated by all bins and categories, so only the aggregated counts are
        exploded per pair, not the input rows.
        """
        columns = sorted(self.roles.columns)
        numerical = set(self.roles.numerical)
        pairs = [
            pair for pair in combinations(columns, 2) if not numerical.issuperset(pair)
        ]
        cells_sql = ", ".join(
            f"struct(string({quoted(a)}) AS a, string({quoted(b)}) AS b)"
            for a, b in pairs
        )
        exploded_cells = posexplode(
            expr(f"array({cells_sql})").cast("array<struct<a: string, b: string>>")
        )
        joint_counts = (
            self._cells()
            .select(exploded_cells.alias("pair", "cell"), *_SOURCE_COUNT_COLUMNS)
            .groupBy("pair", "cell.a", "cell.b")
            .agg(*[F.sum(name).alias(name) for name in _SOURCE_COUNT_COLUMNS])
        )
        by_pair = joint_counts.groupBy("pair").agg(
            count("*").alias("n_cells"), self._overlap().alias("score")
        )
        return self._with_pair_names(by_pair.filter("score IS NOT NULL"), pairs)

    def scores(self) -> dict[str, float | None]:
        """Average the column and pair scores into the overall ``SCORES``. All are None if either table is empty."""
        if not (self.extent.n_real and self.extent.n_synthetic):
            return dict.fromkeys(SCORES)
        metrics = (self.validity, self.shapes, self.correlations, self.contingencies)
        tasks = [partial(_collect_non_null_scores, metric) for metric in metrics]
        validity, shapes, correlations, contingencies = run_in_parallel(
            self.spark, tasks
        )
        pair_scores = correlations + contingencies
        return {
            "validity": fmean(validity),
            "diagnostic_score": fmean([fmean(validity), self.structure]),
            "column_shapes": fmean(shapes),
            "pair_trends": fmean(pair_scores) if pair_scores else None,
            "quality_score": fmean(
                fmean(scores) for scores in (shapes, pair_scores) if scores
            ),
        }

    def _cells(self) -> DataFrame:
        """Count real and synthetic rows for each combination of categories and numerical bins."""
        bins = {
            name: _pair_bin(named(name), *bounds)
            for name, bounds in self.extent.ranges.items()
        }
        return _count_by_source(self._rows.withColumns(bins))

    def _category_counts(self) -> DataFrame:
        """Count real and synthetic rows by ``value`` and ``column_no``, the index into ``roles.columns``."""
        counts = _count_by_source(
            melt_with_column_index(self._rows, self.roles.categorical, TEXT, ["_real"])
        )
        return counts.withColumn(
            "column_no", col("column_no") + len(self.roles.numerical)
        )

    def _overlap(self) -> Column:
        """Return 1 minus the total variation distance, as an aggregate over the real and synthetic counts."""
        freq_diff = f"abs(try_divide(n_real, {self.extent.n_real}) - try_divide(n_synthetic, {self.extent.n_synthetic}))"
        return expr(f"abs(1 - sum({freq_diff}) / 2)")

    def _by_role(self, if_numerical: str, if_categorical: str) -> Column:
        return when(
            col("column_name").isin(*self.roles.numerical), if_numerical
        ).otherwise(if_categorical)

    def _with_pair_names(
        self, by_pair: DataFrame, pairs: Sequence[tuple[str, str]]
    ) -> DataFrame:
        records = [
            {"pair": index, "column_a": a, "column_b": b}
            for index, (a, b) in enumerate(pairs)
        ]
        names_df = create_local_dataframe(
            self.spark, records, build_schema(pair=INT, column_a=TEXT, column_b=TEXT)
        )
        return names_df.join(broadcast(by_pair), "pair", "left").drop("pair")


def _count_by_source(df: DataFrame) -> DataFrame:
    """Count real and synthetic rows, grouped by every column except ``_real``."""
    keys = [named(name) for name in df.columns if name != "_real"]
    return df.groupBy(*keys).agg(
        expr("count_if(_real) AS n_real"), expr("count_if(NOT _real) AS n_synthetic")
    )


def _pair_bin(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    if min_value == max_value:
        return lit(0)
    scaled = (
        PAIR_BINS * (value.cast("double") - min_value) / float(max_value - min_value)
    )
    return floor(greatest(least(scaled, lit(PAIR_BINS - 1)), lit(0)))


def _collect_non_null_scores(part: Callable[[], DataFrame]) -> list[float]:
    return [score for (score,) in part().select("score").collect() if score is not None]
