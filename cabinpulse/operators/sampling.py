"""Deterministic top-k selection and sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    struct,
)

from cabinpulse.functions.columns import named, nan_to_null
from cabinpulse.functions.randomness import fingerprint, uniform
from cabinpulse.operators.prepare import count_copies
from cabinpulse.sizing import rows_per_task


def get_top_rows(df: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` rows, ordered by all columns, with their ``position``. Uses top-k, not a full sort."""
    sort_columns = [named(name) for name in df.columns]
    top_df = nan_to_null(df).orderBy(*sort_columns).limit(size)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_columns)).alias("position"),
        *sort_columns
    )


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``size`` rows (or all rows if there are fewer), independent of partitioning.

    Each row gets an exponentially distributed sort key, and the rows with the smallest keys are selected.
    Duplicates would hash to the same key, so their keys are generated as order statistics instead: the
    first of m duplicates is drawn at rate m, and each later one adds a spacing whose rate is the number
    of duplicates remaining. Only fingerprints are shuffled to find the candidates, and full rows are
    fetched for those candidates alone.
    """
    columns = [named(name) for name in df.columns]
    fingerprinted_df = nan_to_null(df).withColumn("_print", fingerprint(df.columns))

    def draw_spacing(copy_number: Column) -> Column:
        random_value = uniform(
            struct("_print", copy_number.cast("long")), seed, "sample"
        )
        return -log(random_value) / (col("n_copies") - copy_number + 1)

    counts_df = fingerprinted_df.groupBy("_print").agg(count("*").alias("n_copies"))
    top_fingerprints_df = (
        counts_df.orderBy(draw_spacing(lit(1)), "_print").limit(size).select("_print")
    )
    if size <= rows_per_task(df.sparkSession):
        top_fingerprints_df = broadcast(top_fingerprints_df)

    candidates_df = count_copies(
        fingerprinted_df.join(top_fingerprints_df, "_print", "left_semi")
    )
    exploded_df = candidates_df.withColumn(
        "_copy", explode(sequence(lit(1), least("n_copies", lit(size))))
    )
    sort_key = F.sum(draw_spacing(col("_copy"))).over(
        Window.partitionBy("_print", *columns).orderBy("_copy")
    )
    return (
        exploded_df.withColumn("_finish", sort_key)
        .orderBy("_finish", *columns)
        .limit(size)
        .select(*columns)
    )
