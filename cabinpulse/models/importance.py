"""Permutation feature importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, explode, expr, lit, sequence, struct, when

from cabinpulse.config import SEED
from cabinpulse.functions.columns import array_literal, named
from cabinpulse.functions.randomness import random_bits
from cabinpulse.models.ensembles import Model
from cabinpulse.models.serving import with_prediction
from cabinpulse.operators.ordering import with_row_number
from cabinpulse.schema import LABEL, ROW_ID
from cabinpulse.scratch import checkpoint_and_count
from cabinpulse.sizing import estimate_task_count


def compute_permutation_importance(
    df: DataFrame,
    model: Model,
    features: Sequence[str],
    target: str = LABEL,
    n_repeats: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n_rows``, baseline ``accuracy`` and ``importance`` (expected accuracy drop) per permuted ``feature``.

    Rows are ordered by a hash of their IDs, and each feature is circularly shifted by 1 to ``n_repeats``
    positions. This produces full permutations with a single join, independent of partitioning.
    """
    is_correct = (col("prediction") == named(target)).cast("int")
    scored_df = with_prediction(
        df.select(ROW_ID, named(target), *map(named, features)), model
    )
    new_columns = {
        "_bits": random_bits(col(ROW_ID), seed, "shuffle"),
        "_was_right": is_correct,
    }
    baseline_df = scored_df.withColumns(new_columns).drop("probability", "prediction")
    indexed_df, n_rows = checkpoint_and_count(
        with_row_number(baseline_df, [], ["_bits", ROW_ID], "_place")
    )
    offsets = explode(sequence(lit(1), lit(max(min(n_repeats, n_rows - 1), 1))))
    shifted_position = expr(f"(_place + _step - 1) % {n_rows or 1} + 1")
    shifted_df = indexed_df.withColumn("_step", offsets).withColumn(
        "_place", shifted_position
    )
    replacements_df = indexed_df.select(
        "_place", struct(*map(named, features)).alias("_lent")
    )
    n_tasks = estimate_task_count(df.sparkSession, n_rows * n_repeats * len(features))
    joined_df = shifted_df.repartition(n_tasks, "_place").join(
        replacements_df, "_place"
    )

    exploded_df = joined_df.withColumn(
        "feature", explode(array_literal(features, "string"))
    )
    permuted_df = exploded_df.withColumns(
        {
            name: when(col("feature") == name, col("_lent")[name]).otherwise(
                named(name)
            )
            for name in features
        }
    )
    # Correct for fixed points: a uniform permutation keeps a row's value with probability 1 / n_rows; a shift never does.
    accuracy_drop = avg(col("_was_right") - is_correct) * (n_rows - 1) / (n_rows or 1)
    summary_aggs = [
        lit(n_rows).cast("long").alias("n_rows"),
        avg("_was_right").alias("accuracy"),
    ]
    return (
        with_prediction(permuted_df, model)
        .groupBy("feature")
        .agg(*summary_aggs, accuracy_drop.alias("importance"))
    )
