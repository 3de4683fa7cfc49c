"""Gaussian copula that preserves each column's marginal distribution and models dependence with normal scores."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get
from pyspark.sql.types import FractionalType, StructType

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.functions.columns import array_literal, named, nan_to_null
from cabinpulse.functions.normal import normal_quantile
from cabinpulse.functions.times import numeric_to_type, temporal_to_numeric
from cabinpulse.operators.binning import with_bins
from cabinpulse.operators.encoding import translate
from cabinpulse.schema import DOUBLE, LONG, build_schema
from cabinpulse.scratch import checkpoint
from cabinpulse.sizing import broadcast_if_small, max_lookup_rows, estimate_task_count
from cabinpulse.synthesis import marginals
from cabinpulse.synthesis.beta import fit_betas
from cabinpulse.synthesis.roles import ColumnRoles

SYNTHETIC_ID = "synthetic_id"
MARGINALS = ("empirical", "beta")

# Shrinkage toward the identity matrix, so the Cholesky factor exists even for perfectly correlated columns.
_CORRELATION_SHRINKAGE = 1e-6

_STEPS_PER_STDDEV = 16_384

# Rows are sampled in blocks of this size, each with its own random number generator.
_BLOCK_SIZE = 10_000


class NormalScores:
    """Maps a DataFrame's values to standard normal scores at the midpoints of their CDF intervals."""

    def __init__(self, rows: DataFrame, roles: ColumnRoles):
        dtypes = dict.fromkeys(roles.numerical, "double") | dict.fromkeys(
            roles.categorical, "string"
        )
        self.rows = nan_to_null(rows).select(
            *[named(name).cast(dtype).alias(name) for name, dtype in dtypes.items()]
        )
        self.roles = roles
        self.numbers, self.categories = run_in_parallel(
            rows.sparkSession,
            [
                lambda: checkpoint(
                    marginals.compute_numeric_intervals(rows, roles.numerical)
                ),
                lambda: checkpoint(
                    marginals.compute_category_intervals(rows, roles.categorical)
                ),
            ],
        )

    def correlation(self) -> tuple[np.ndarray, int]:
        """Compute the correlation matrix over ``roles.columns`` and the row count in a single pass.

        Missing numeric values get a score of 0, and constant columns are uncorrelated with all others.
        Numeric scores are looked up in a broadcast grid to avoid shuffling rows by value.
        """
        grids = self.rows.sparkSession.sparkContext.broadcast(
            _build_score_grids(self.numbers, self.roles.numerical)
        )
        size = len(self.roles.columns) + 1

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((size, size))
            for batch in batches:
                scores = {
                    name: batch[name].to_numpy(zero_copy_only=False)
                    for name in batch.schema.names
                }
                for name, (edges, bin_scores) in grids.value.items():
                    scores[name] = bin_scores[np.searchsorted(edges, scores[name])]
                matrix = np.vstack([np.ones(batch.num_rows), *scores.values()])
                gram += matrix @ matrix.T
            yield pa.record_batch(
                {"slot": np.arange(size * size), "total": gram.ravel()}
            )

        encoded = translate(
            self.rows, self.roles.categorical, _build_score_table(self.categories)
        )
        partial_sums = encoded.mapInArrow(
            compute_partial_gram, "slot long, total double"
        )
        gram = np.zeros(size * size)
        for index, total in partial_sums.groupBy("slot").sum("total").collect():
            gram[index] = total
        n_rows = round(gram[0])
        moments = gram.reshape(size, size) / max(n_rows, 1)
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
        return (
            np.divide(covariance, scale, out=np.eye(len(scale)), where=scale > 0).clip(
                -1, 1
            ),
            n_rows,
        )


def _midpoint_normal_score() -> Column:
    return normal_quantile(expr("(low + high) / 2")).alias("score")


def _build_score_table(intervals: DataFrame) -> DataFrame:
    return intervals.select("column_name", "value", _midpoint_normal_score())


def _build_score_grids(
    intervals: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each column's maximum value and mean score per normal score bin, with a final score of 0 for nulls.

    A frequent value occupies its own bin and so keeps its exact score. Scores lie in [-8, 8], which
    bounds the number of bins regardless of cardinality.
    """
    scored = intervals.select("column_name", "value", "n", _midpoint_normal_score())
    bins = scored.groupBy("column_name", floor(col("score") * _STEPS_PER_STDDEV))
    grid = (
        bins.agg(F.max("value").alias("edge"), expr("sum(n * score) / sum(n) AS score"))
        .toArrow()
        .sort_by("edge")
    )
    grids = {name: grid.filter(pc.equal(grid["column_name"], name)) for name in columns}
    return {
        name: (table["edge"].to_numpy(), np.append(table["score"].to_numpy(), 0.0))
        for name, table in grids.items()
    }


@dataclass(frozen=True)
class Copula:
    """A fitted Gaussian copula. ``categories`` is kept as a DataFrame because its cardinality is unbounded."""

    schema: StructType
    roles: ColumnRoles
    knots: Mapping[str, Sequence[float]]
    missing_shares: Mapping[str, float]
    categories: DataFrame
    correlation: np.ndarray
    n_fitted: int

    @classmethod
    def fit(
        cls, rows: DataFrame, roles: ColumnRoles, marginal: str = "empirical"
    ) -> Copula:
        """Fit on all ``rows``. Numeric marginals use exact quantiles ('empirical') or a beta distribution ('beta')."""
        if marginal not in MARGINALS:
            raise ValueError(f"Unknown marginal '{marginal}'; choose from {MARGINALS}")
        scores = NormalScores(temporal_to_numeric(rows), roles)
        (correlation, n_rows), knot_rows = run_in_parallel(
            rows.sparkSession,
            [scores.correlation, marginals.knots(scores.numbers).collect],
        )
        if n_rows == 0:
            raise ValueError("There are no rows to fit a copula to")
        # An all-null column is always sampled as null, so its placeholder knot never appears in the output.
        missing_shares = dict.fromkeys(roles.numerical, 1.0) | {
            row.column_name: row.missing_share for row in knot_rows
        }
        knots = {
            name: sorted(row.knot_value for row in knot_rows if row.column_name == name)
            or [0.0]
            for name in roles.numerical
        }
        if marginal == "beta":
            knots |= {
                name: fit.knots(marginals.N_PARTS)
                for name, fit in fit_betas(scores.numbers).items()
            }
        schema = StructType(
            [
                field
                for field in rows.schema
                if field.name in (*roles.columns, *roles.ids)
            ]
        )
        # Round for reproducible sampling: the last digits depend on the order in which partial sums were added.
        return cls(
            schema,
            roles,
            knots,
            missing_shares,
            scores.categories,
            correlation.round(8),
            n_rows,
        )

    def draw(self, n_rows: int, seed: int) -> DataFrame:
        """Sample synthetic rows, setting every ID column to the 1-based row number.

        The output is deterministic for a given seed, regardless of partitioning or task retries.
        """
        samples = self._with_categories(self._numbers_and_points(n_rows, seed))
        samples = samples.withColumns(dict.fromkeys(self.roles.ids, col(SYNTHETIC_ID)))
        cast_columns = [
            numeric_to_type(named(field.name), field.dataType).alias(field.name)
            for field in self.schema
        ]
        return samples.select(SYNTHETIC_ID, *cast_columns)

    def _numbers_and_points(self, n_rows: int, seed: int) -> DataFrame:
        """Sample correlated normals, transform them to uniforms and apply the inverse CDF of each numeric column."""
        columns = self.roles.columns
        knots = self.knots
        missing_shares = self.missing_shares
        discrete_columns = {
            field.name
            for field in self.schema
            if not isinstance(field.dataType, FractionalType)
        }
        cholesky = np.linalg.cholesky(
            (1 - _CORRELATION_SHRINKAGE) * self.correlation
            + _CORRELATION_SHRINKAGE * np.eye(len(columns))
        )
        grid = np.linspace(-8, 8, 8001)
        cdf = np.array([NormalDist().cdf(z) for z in grid])

        def sample_block(start: int) -> pa.RecordBatch:
            ids = np.arange(start, min(start + _BLOCK_SIZE, n_rows)) + 1
            rng = np.random.default_rng([seed, start])
            samples = dict(
                zip(
                    columns,
                    np.interp(
                        cholesky @ rng.standard_normal((len(columns), len(ids))),
                        grid,
                        cdf,
                    ),
                )
            )
            for name, quantiles in knots.items():
                values = np.interp(
                    samples[name], np.linspace(0, 1, len(quantiles)), quantiles
                )
                null_mask = rng.random(len(ids)) < missing_shares[name]
                samples[name] = pa.array(
                    values.round() if name in discrete_columns else values,
                    mask=null_mask,
                )
            return pa.record_batch({SYNTHETIC_ID: ids, **samples})

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                sample_block(start)
                for batch in batches
                for start in batch["id"].to_pylist()
            )

        spark = self.categories.sparkSession
        offsets = spark.range(
            0, n_rows, _BLOCK_SIZE, estimate_task_count(spark, n_rows)
        )
        return offsets.mapInArrow(
            sample_partition,
            build_schema(**{SYNTHETIC_ID: LONG}, **dict.fromkeys(columns, DOUBLE)),
        )

    def _with_categories(self, samples: DataFrame) -> DataFrame:
        """Map each uniform sample to the category whose CDF interval contains it."""
        limit = max_lookup_rows(samples.sparkSession)
        intervals = self.categories.select("column_name", "high", "value").take(
            limit + 1
        )
        if len(intervals) > limit:
            return self._join_categories(samples)
        edges = defaultdict(list)
        values = defaultdict(list)
        for name, high, value in sorted(intervals):
            edges[name].append(high)
            values[name].append(value)
        bins = col("_places")
        category_exprs = {
            name: get(array_literal(values[name], "string"), bins[i])
            for i, name in enumerate(edges)
        }
        return with_bins(samples, edges, "_places").withColumns(category_exprs)

    def _join_categories(self, samples: DataFrame) -> DataFrame:
        """Look up categories by equi-joining on bins of [0, 1]. Samples are uniform and average two candidates each."""
        n_bins = self.categories.count()
        bin_expr = (
            f"explode(sequence(floor(low * {n_bins}), floor(high * {n_bins}))) AS _slot"
        )
        binned = self.categories.selectExpr(
            "column_name", "value AS _value", "low AS _low", "high AS _high", bin_expr
        )
        binned = broadcast_if_small(binned)
        for name in self.roles.categorical:
            uniform = named(name)
            lookup = binned.filter(col("column_name") == name).drop("column_name")
            in_interval = (uniform >= col("_low")) & (
                (uniform < col("_high")) | (col("_high") == 1)
            )
            joined = samples.join(
                lookup, (floor(uniform * n_bins) == col("_slot")) & in_interval
            )
            samples = joined.withColumn(name, col("_value")).drop(*lookup.columns)
        return samples
