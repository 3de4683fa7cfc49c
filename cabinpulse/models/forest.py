"""Batch and streaming inference with a saved forest and its category codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct

from cabinpulse.functions.columns import MISSING_CATEGORY, named, text_columns
from cabinpulse.models.trees import Trees
from cabinpulse.operators.encoding import UNSEEN_CODE, encode_categories
from cabinpulse.session import ship_package

CategoryCodes = Mapping[str, Mapping[str, int]]


@dataclass(frozen=True)
class Forest:
    """A tree ensemble over ``features``. Categories are mapped to their codes, and unseen categories to -1."""

    features: Sequence[str]
    codes: CategoryCodes
    trees: Trees

    @classmethod
    def from_nodes(cls, nodes: pa.Table, codes: CategoryCodes) -> Forest:
        features = sorted(nodes["feature"].drop_null().unique().to_pylist())
        return cls(features, codes, Trees.from_nodes(nodes, features))

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """Add the probability of label 1. The forest is broadcast to avoid a shuffle."""
        return df.withColumn(
            name,
            predict_forest_probability(df.sparkSession, {0: self}, lit(0), df.columns),
        )

    def probabilities(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the mean leaf value for each row. Features absent from the batch are treated as missing."""
        matrix = np.full((len(self.features), batch.num_rows), np.nan)
        for index, name in enumerate(self.features):
            if name in batch.schema.names:
                matrix[index] = self._as_numbers(name, batch[name]).to_numpy(
                    zero_copy_only=False
                )
        return self.trees.mean_value(matrix)

    def _as_numbers(self, name: str, values: pa.Array) -> pa.Array:
        if not (
            pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
        ):
            return values.cast(pa.float64(), safe=False)
        codes = self.codes.get(name, {})
        indices = pc.index_in(
            values.fill_null(MISSING_CATEGORY), pa.array(list(codes), values.type)
        )
        return (
            pa.array(list(codes.values()), pa.int64())
            .take(indices)
            .fill_null(UNSEEN_CODE)
        )


@dataclass(frozen=True)
class ForestWithCodeTable:
    """A forest that keeps its codes in a ``feature, category, code`` lookup table to support any cardinality."""

    forest: Forest
    codes: DataFrame

    @classmethod
    def from_nodes(cls, nodes: pa.Table, codes: DataFrame) -> ForestWithCodeTable:
        return cls(Forest.from_nodes(nodes, {}), codes)

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        categorical_cols = [
            feature for feature in text_columns(df) if feature in self.forest.features
        ]
        encoded_df = encode_categories(
            df.withColumn("_texts", struct(*map(named, categorical_cols))),
            self.codes,
            categorical_cols,
        )
        original_columns = {
            feature: col("_texts")[feature] for feature in categorical_cols
        }
        return (
            self.forest.score(encoded_df, name)
            .withColumns(original_columns)
            .drop("_texts")
        )


def predict_forest_probability(
    spark: SparkSession,
    forests: Mapping[int, Forest],
    model_id: Column,
    columns: Sequence[str],
) -> Column:
    """Return each row's probability from the forest selected by ``model_id``, or null if none matches.

    ``columns`` lists the available columns. Only features that some forest splits on are sent to the Python UDF.
    """
    ship_package(spark)
    broadcast_forests = {
        key: spark.sparkContext.broadcast(forest) for key, forest in forests.items()
    }
    required_cols = [
        name
        for name in columns
        if any(name in forest.features for forest in forests.values())
    ]

    @arrow_udf("double")
    def mean_leaf_value(inputs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(inputs)
        result = np.full(batch.num_rows, np.nan)
        for key in broadcast_forests.keys() & set(batch["_model"].unique().to_pylist()):
            mask = pc.equal(batch["_model"], key).fill_null(False)
            result[mask.to_numpy(zero_copy_only=False)] = broadcast_forests[
                key
            ].value.probabilities(batch.filter(mask))
        return pa.array(result, from_pandas=True)

    return mean_leaf_value(struct(model_id.alias("_model"), *map(named, required_cols)))
