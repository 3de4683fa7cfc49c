"""Binning of numeric columns."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from cabinpulse.functions.columns import quoted


def with_bins(
    df: DataFrame, edges: Mapping[str, Sequence[float]], output_col: str = "bins"
) -> DataFrame:
    """Add an array with one bin index per column in ``edges``: the index of the first edge >= the value.

    Edges must be finite and ascending. With n edges, values above the last get bin n and missing values bin n + 1.
    """
    input_cols, bin_cols = (
        [f"_{prefix}_{index}" for index in range(len(edges))]
        for prefix in ("number", "bin")
    )
    if edges:
        values = [
            expr(f"coalesce(double({quoted(column)}), double('NaN'))")
            for column in edges
        ]
        # MLlib's bins are left-closed, so each starts at the next representable float after an edge.
        splits = [
            [
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in col_edges),
                math.inf,
            ]
            for col_edges in edges.values()
        ]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=input_cols,
            outputCols=bin_cols,
            handleInvalid="keep",
        )
        df = bucketizer.transform(df.withColumns(dict(zip(input_cols, values))))
    bins = array(*[expr(f"int({bin_col})") for bin_col in bin_cols]).cast("array<int>")
    return df.withColumn(output_col, bins).drop(*input_cols, *bin_cols)
