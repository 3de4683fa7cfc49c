"""Feature encoding for the models, fitted on the training data only.

Every training category gets its own code. Tree models search for splits over quantile bins of each
numeric feature, while linear models and neural networks use the continuous values.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.functions.columns import (
    as_category,
    named,
    require_columns,
    text_columns,
)
from cabinpulse.operators.binning import with_bins
from cabinpulse.operators.encoding import count_categories
from cabinpulse.operators.quantiles import bucketed_quantiles
from cabinpulse.operators.reshape import melt_with_column_index
from cabinpulse.schema import DOUBLE
from cabinpulse.scratch import cached
from cabinpulse.sizing import TooLargeError, measure_size_bytes

# Every model in a search includes the category vocabulary. Above this size the search fails rather than truncating it.
MAX_CATEGORY_BYTES = 128 << 20

# Values more than this many interdecile ranges beyond the outer deciles are treated as data errors and clipped.
_OUTLIER_RANGE_MULTIPLIER = 3

# Up to this many entries, building a dense vector is cheaper than encoding and assembling a sparse one.
_MAX_DENSE_ENTRIES = 64


def quantile_knots(
    rows: DataFrame, columns: Sequence[str], n_parts: int
) -> dict[str, list[float]]:
    """Return each column's finite interior quantiles in ascending order, independent of partitioning."""
    knots = {name: [] for name in columns}
    for column_index, _, value in bucketed_quantiles(
        melt_with_column_index(rows, columns, DOUBLE), ["column_no"], n_parts
    ).collect():
        if math.isfinite(value):
            knots[columns[column_index]].append(value)
    return {name: sorted(values) for name, values in knots.items()}


def get_bin_edges(knots: Iterable[float]) -> list[float]:
    """Return the distinct knots as edges for ``with_bins``. Defaults to ``[0.0]``, as at least one edge is required."""
    return sorted(set(map(float, knots))) or [0.0]


def nominal(codes: Column, name: str, cardinality: int) -> Column:
    """Attach MLlib cardinality metadata, which saves a scan and stays correct even if some values are absent."""
    return codes.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    )


def repartition_by_bins(binned_df: DataFrame) -> DataFrame:
    """Co-locate rows with equal ``bins`` so tree models score them once. Spark splits skewed partitions."""
    hashed_df = binned_df.withColumn("_cell", xxhash64("bins"))
    return (
        hashed_df.hint("rebalance", "_cell").sortWithinPartitions("_cell").drop("_cell")
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Vocabularies for categorical features; bin edges, clip bounds, mean and standard deviation for numeric ones."""

    features: list[str]
    categories: dict[str, list[str]]
    edges: dict[str, list[float]]
    scales: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], n_bins: int
    ) -> FeatureSpace:
        require_columns(train, features, "Feature")
        categorical_cols = [name for name in features if name in text_columns(train)]
        numeric_cols = [name for name in features if name not in categorical_cols]
        tasks = [
            partial(_collect_categories, train, categorical_cols),
            partial(quantile_knots, train, numeric_cols, n_bins),
        ]
        categories, knots = run_in_parallel(train.sparkSession, tasks)
        edges = {name: get_bin_edges(knots[name]) for name in numeric_cols}
        return cls(
            list(features),
            categories,
            edges,
            {name: _compute_scaling_params(knots[name]) for name in numeric_cols},
        )

    @property
    def code_counts(self) -> list[int]:
        """The number of codes per categorical feature. The last code is reserved for unseen categories."""
        return [len(vocabulary) + 1 for vocabulary in self.categories.values()]

    @property
    def bin_counts(self) -> list[int]:
        return self.code_counts + [len(edges) + 2 for edges in self.edges.values()]

    @property
    def n_scaled(self) -> int:
        return sum(map(len, self.categories.values())) + 2 * len(self.scales)

    def with_bins(self, rows: DataFrame) -> DataFrame:
        """Add ``bins`` (category codes, then numeric bin indices) and ``numbers`` (standardised numeric features)."""
        category_cols, code_cols = (
            [f"_{prefix}_{index}" for index in range(len(self.categories))]
            for prefix in ("text", "code")
        )
        if self.categories:
            indexer = StringIndexerModel.from_arrays_of_labels(
                list(self.categories.values()), category_cols, code_cols, "keep"
            )
            rows = indexer.transform(
                rows.withColumns(
                    dict(zip(category_cols, map(as_category, self.categories)))
                )
            )
        numeric_exprs = [
            expr
            for name, scale in self.scales.items()
            for expr in _standardise_column(name, *scale)
        ]
        # The indexer gives unseen categories an arbitrary index beyond the known ones, so clamp it to the last code.
        clamped_codes = [
            least(code, lit(n_codes - 1))
            for code, n_codes in zip(code_cols, self.code_counts)
        ]
        new_columns = {
            "bins": concat(array(*clamped_codes).cast("array<int>"), "bins"),
            "numbers": array(*numeric_exprs).cast("array<double>"),
        }
        return (
            with_bins(rows, self.edges)
            .withColumns(new_columns)
            .drop(*category_cols, *code_cols)
        )

    def with_coded(self, binned_df: DataFrame) -> DataFrame:
        """Add the ``coded`` vector, with nominal metadata so trees can split on any subset of categories."""
        n_categorical = len(self.categories)
        attrs_by_type = {
            "nominal": [
                {"idx": index, "num_vals": n_codes}
                for index, n_codes in enumerate(self.code_counts)
            ],
            "numeric": [
                {"idx": index} for index in range(n_categorical, len(self.features))
            ],
        }
        ml_attr = {
            "attrs": {
                attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
            },
            "num_attrs": len(self.features),
        }
        return binned_df.select(
            "*", array_to_vector("bins").alias("coded", metadata={"ml_attr": ml_attr})
        )

    def with_scaled(self, binned_df: DataFrame) -> DataFrame:
        """Add the ``scaled`` vector: one-hot categories, then each numeric feature and its missing indicator."""
        if self.n_scaled > _MAX_DENSE_ENTRIES:
            return self._with_sparse_scaled(binned_df)
        known_codes = [
            (index, code)
            for index, n_codes in enumerate(self.code_counts)
            for code in range(n_codes - 1)
        ]
        entries = [f"double(bins[{index}] = {code})" for index, code in known_codes]
        entries += [f"numbers[{index}]" for index in range(2 * len(self.scales))]
        vector = array_to_vector(F.expr(f"array({', '.join(entries)})"))
        return binned_df.select(
            "*",
            vector.alias("scaled", metadata={"ml_attr": {"num_attrs": self.n_scaled}}),
        )

    def _with_sparse_scaled(self, binned_df: DataFrame) -> DataFrame:
        code_cols, one_hot_cols = (
            [f"_{prefix}_{n}" for n in range(len(self.categories))]
            for prefix in ("code", "indicators")
        )
        numeric_cols = [f"_scaled_{index}" for index in range(2 * len(self.scales))]
        expanded_df = binned_df.select(
            "*",
            *[
                nominal(col("bins")[index], code_cols[index], n)
                for index, n in enumerate(self.code_counts)
            ],
            *[
                col("numbers")[index].alias(name)
                for index, name in enumerate(numeric_cols)
            ],
        )
        if self.categories:
            expanded_df = (
                OneHotEncoder(inputCols=code_cols, outputCols=one_hot_cols)
                .fit(expanded_df)
                .transform(expanded_df)
            )
        assembler = VectorAssembler(
            inputCols=one_hot_cols + numeric_cols, outputCol="scaled"
        )
        return assembler.transform(expanded_df).drop(
            *code_cols, *one_hot_cols, *numeric_cols
        )

    def with_vectors(self, binned_df: DataFrame) -> DataFrame:
        return self.with_scaled(self.with_coded(binned_df))

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the feature columns for all model types. Spark prunes the unused ones."""
        return self.with_vectors(self.with_bins(rows))


def _collect_categories(
    train: DataFrame, features: Sequence[str]
) -> dict[str, list[str]]:
    categories = {name: [] for name in features}
    with cached(count_categories(train, features)) as counts_df:
        if measure_size_bytes(counts_df) > MAX_CATEGORY_BYTES:
            raise TooLargeError(
                f"The categories of {features} take more than {MAX_CATEGORY_BYTES:,} bytes"
            )
        for feature, category, _ in sorted(counts_df.collect()):
            categories[feature].append(category)
    return categories


def _compute_scaling_params(knots: Sequence[float]) -> list[float | None]:
    """Return the lower and upper clip bounds (None if the interdecile range is 0), mean and standard deviation."""
    if len(set(knots)) < 2:
        return [None, None, knots[0] if knots else 0.0, 1.0]
    p10, *_, p90 = statistics.quantiles(knots, n=10, method="inclusive")
    bounds = [None, None]
    if p10 < p90:
        bounds = [
            p10 - _OUTLIER_RANGE_MULTIPLIER * (p90 - p10),
            p90 + _OUTLIER_RANGE_MULTIPLIER * (p90 - p10),
        ]
        knots = [min(max(knot, bounds[0]), bounds[1]) for knot in knots]
    return [*bounds, statistics.mean(knots), statistics.pstdev(knots)]


def _standardise_column(
    name: str, lower: float | None, upper: float | None, mean: float, stddev: float
) -> list[Column]:
    """Return the z-score of the clipped value and a missing indicator. Missing or infinite values give 0 and 1."""
    value = named(name).cast("double")
    is_finite = coalesce(F.abs(value) < math.inf, lit(False))
    clipped = least(greatest(value, lit(lower)), lit(upper))
    return [
        when(is_finite, (clipped - mean) / stddev).otherwise(0.0),
        (~is_finite).cast("double"),
    ]
