"""Ensemble blending of model predictions stored as one column per model."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    posexplode,
    when,
)

from cabinpulse.functions.columns import array_literal, named, nan_to_null, quoted
from cabinpulse.functions.labels import DECISION_THRESHOLD, predicted_label
from cabinpulse.operators.metrics import Metric, report_at_half
from cabinpulse.scratch import cached, checkpoint_and_count
from cabinpulse.sizing import estimate_task_count


def average_members(df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Add the members' mean ``probability``, ignoring missing values, its ``prediction``, and the vote counts."""
    names = [quoted(name) for name in members]
    n_members = " + ".join(f"int({name} IS NOT NULL)" for name in names)
    averaged_df = nan_to_null(df).selectExpr(
        "*",
        f"{n_members} AS n_members",
        " + ".join(f"if({name} > {DECISION_THRESHOLD}, 1, 0)" for name in names)
        + " AS n_votes",
        f"try_divide({' + '.join(f'coalesce({name}, 0)' for name in names)}, {n_members}) AS probability",
    )
    return averaged_df.withColumn("prediction", predicted_label(col("probability")))


@dataclass(frozen=True)
class EnsembleSelection:
    """The member picked at each step of a forward selection, and the blend's score after that step."""

    picks: tuple[str, ...]
    scores: tuple[float, ...]

    @property
    def best_size(self) -> int:
        """The smallest number of picks that reaches the highest score."""
        return self.scores.index(max(self.scores)) + 1

    def weights(self, size: int | None = None) -> dict[str, float]:
        """Return each selected member's share of the first ``size`` picks. ``size`` defaults to ``best_size``."""
        size = size or self.best_size
        return {
            name: n / size for name, n in sorted(Counter(self.picks[:size]).items())
        }


def run_forward_selection(
    df: DataFrame, members: Sequence[str], metric: Metric, n_picks: int = 25
) -> EnsembleSelection:
    """Run forward selection with replacement (Caruana et al., 2004), greedily adding the member that helps most.

    ``df`` has ``label``, ``weight`` and a column per member with no missing values. Ties go to the first name in
    code point order. The first pick is the best single member, so the best blend is never worse than that.

    Each step scores all candidates in a single pass.
    """
    members = sorted(members)
    picks, scores = (), ()
    if metric.compute is report_at_half:
        df = _collapse_unanimous_cases(df, members)
    df, n_rows = checkpoint_and_count(
        df.select("label", "weight", *map(named, members))
    )
    with cached(
        df.repartition(estimate_task_count(df.sparkSession, n_rows))
    ) as cached_df:
        for _ in range(n_picks):
            candidate_scores = dict(
                zip(
                    members,
                    _score_blends(
                        cached_df, members, [(*picks, name) for name in members], metric
                    ),
                )
            )
            best_member = max(candidate_scores, key=candidate_scores.get)
            picks, scores = (*picks, best_member), (
                *scores,
                candidate_scores[best_member],
            )
    return EnsembleSelection(picks, scores)


def _collapse_unanimous_cases(df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Aggregate rows where all members agree into at most four weighted rows, since every blend agrees on them too."""
    estimates = array(*map(named, members))
    unanimous_label = when(array_min(estimates) > DECISION_THRESHOLD, 1.0).when(
        array_max(estimates) <= DECISION_THRESHOLD, 0.0
    )
    member_cols = [
        coalesce(unanimous_label, named(name)).alias(name) for name in members
    ]
    return df.groupBy("label", *member_cols).agg(F.sum("weight").alias("weight"))


def _score_blends(
    df: DataFrame,
    members: Sequence[str],
    blends: Sequence[tuple[str, ...]],
    metric: Metric,
) -> list[float]:
    """Score each blend, using the worst score if undefined. Blends are passed as data so all passes share a plan."""
    pick_counts = array_literal(
        [[*map(blend.count, members), len(blend)] for blend in blends], "array<double>"
    )
    weighted_sum = " + ".join(
        f"_counts[{index}] * {quoted(name)}" for index, name in enumerate(members)
    )
    blended_df = df.select(
        "*", posexplode(pick_counts).alias("blend", "_counts")
    ).selectExpr(
        "blend",
        "label",
        "weight",
        f"({weighted_sum}) / _counts[{len(members)}] AS estimate",
    )
    scores_by_blend = dict(metric.scores(blended_df, ["blend"]).collect())
    worst_score = 0.0 if metric.sign > 0 else -math.inf
    scores = map(scores_by_blend.get, range(len(blends)))
    return [
        worst_score if score is None or math.isnan(score) else score for score in scores
    ]
