"""Jobs to generate synthetic data and evaluate its quality against the real data."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.config import SEED, SynthesisParams
from cabinpulse.functions.columns import numeric_columns
from cabinpulse.operators.profile import STATISTICS, describe
from cabinpulse.operators.sampling import uniform_sample
from cabinpulse.schema import DOUBLE, TEXT, build_schema
from cabinpulse.scratch import checkpoint, staged
from cabinpulse.sizing import create_local_dataframe
from cabinpulse.sources.tables import read_csv, write_csv
from cabinpulse.synthesis.copula import SYNTHETIC_ID, Copula
from cabinpulse.synthesis.quality import QualityEvaluator
from cabinpulse.synthesis.roles import ColumnRoles
from cabinpulse.workspace import Report, Workspace

logger = logging.getLogger(__name__)

SYNTHETIC_CSV = "synthetic_rows.csv"

# Sample size for fitting a preview, and the (min, max) number of rows it can generate.
PREVIEW_SAMPLE_SIZE = 500
PREVIEW_DRAWS = (100, 10_000)

_PREVIEW_SCHEMA = build_schema(
    column_name=TEXT, statistic=TEXT, real_value=DOUBLE, synthetic_value=DOUBLE
)


def generate(
    real_df: DataFrame,
    workspace: Workspace,
    params: SynthesisParams = SynthesisParams(),
) -> Report:
    """Fit a copula to a table without key columns, overwrite the synthetic CSV and save the detected column roles."""
    roles = ColumnRoles.detect(real_df)
    copula = Copula.fit(real_df, roles, params.marginal)
    write_csv(
        copula.draw(params.n_rows, params.seed).drop(SYNTHETIC_ID),
        workspace.path(SYNTHETIC_CSV),
    )
    report = {
        "n_real": copula.n_fitted,
        "numerical": roles.numerical,
        "categorical": roles.categorical,
    }
    workspace.write_report("synthesis", report)
    logger.info("Drew %d synthetic rows", params.n_rows)
    return report


def synthesize_table(
    real_df: DataFrame,
    workspace: Workspace,
    n_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Synthesize a table, including ID and temporal columns, write it as CSV and record its diagnostic score.

    ``n_rows`` defaults to the input row count. Diagnostics run on the reloaded CSV.
    """
    roles = ColumnRoles.detect(real_df, find_ids=True)
    synthetic_df = real_df.limit(0)
    if not real_df.isEmpty():
        copula = Copula.fit(real_df, roles)
        synthetic_df = staged(
            copula.draw(copula.n_fitted if n_rows is None else n_rows, seed).drop(
                SYNTHETIC_ID
            )
        )
    write_csv(synthetic_df, workspace.path(SYNTHETIC_CSV))
    reloaded_df = read_csv(
        workspace.spark, workspace.path(SYNTHETIC_CSV), real_df.schema
    )
    score = (
        QualityEvaluator(real_df, reloaded_df, roles)
        .diagnosis()
        .first()["diagnostic_score"]
    )
    workspace.write_report("synthetic_diagnostic", {"diagnostic_score": score})
    return synthetic_df


def evaluate_synthetic_data(real_df: DataFrame, workspace: Workspace) -> Report:
    """Reload and evaluate the CSV written by ``generate``, so the scores reflect what consumers read."""
    synthesis_report = workspace.read_report("synthesis")
    synthetic_df = read_csv(
        workspace.spark, workspace.path(SYNTHETIC_CSV), real_df.schema
    )
    return judge(
        real_df,
        synthetic_df,
        ColumnRoles(synthesis_report["numerical"], synthesis_report["categorical"]),
        workspace,
    )


def judge(
    real_df: DataFrame,
    synthetic_df: DataFrame,
    roles: ColumnRoles,
    workspace: Workspace,
) -> Report:
    """Compute and log the diagnostic and quality scores. ``n_samples`` includes rows with missing values."""
    n_samples = synthetic_df.count()
    with workspace.run_log.run(
        "synthetic-evaluation", "synthetic", ["synthetic"], n_samples=n_samples
    ) as run:
        evaluator = QualityEvaluator(real_df, synthetic_df, roles)
        scores = evaluator.scores()
        run.metrics.update(
            diagnostic_score=scores["diagnostic_score"],
            quality_score=scores["quality_score"],
        )
        workspace.write_report("synthetic_scores", run.metrics)
    logger.info("Judged the synthetic rows: %s", run.metrics)
    return {
        "n_real_complete": evaluator.extent.n_real,
        "n_samples": n_samples,
        **scores,
    }


class Preview:
    """Synthetic data preview for raw surveys. The fitted copula and real data statistics are cached for reuse."""

    def __init__(self, surveys: DataFrame, seed: int = SEED):
        self.surveys, self.seed = surveys, seed

    @cached_property
    def copula(self) -> Copula:
        sample_df = checkpoint(
            uniform_sample(self.surveys, PREVIEW_SAMPLE_SIZE, self.seed).drop(
                "survey_id"
            )
        )
        return Copula.fit(sample_df, ColumnRoles.detect(sample_df))

    @cached_property
    def real_statistics(self) -> DataFrame:
        return checkpoint(_statistics(self.surveys.drop("survey_id"), "real_value"))

    def statistics(self, n_rows: int) -> DataFrame:
        """Generate ``n_rows`` rows and join their numeric column statistics to those of the full real table."""
        if not PREVIEW_DRAWS[0] <= n_rows <= PREVIEW_DRAWS[1]:
            raise ValueError(
                f"A preview draws {PREVIEW_DRAWS[0]} to {PREVIEW_DRAWS[1]:,} rows, not {n_rows:,}"
            )
        spark = self.surveys.sparkSession
        if self.surveys.isEmpty():
            logger.warning("There are no rows to fit a preview to")
            return create_local_dataframe(spark, [], _PREVIEW_SCHEMA)
        real_stats_df, synthetic_stats_df = run_in_parallel(
            spark,
            [
                lambda: self.real_statistics,
                lambda: _statistics(self.draw(n_rows), "synthetic_value"),
            ],
        )
        return real_stats_df.join(
            broadcast(synthetic_stats_df), ["column_name", "statistic"]
        )

    def draw(self, n_rows: int) -> DataFrame:
        return checkpoint(self.copula.draw(n_rows, self.seed).drop(SYNTHETIC_ID))


def _statistics(df: DataFrame, value_col: str) -> DataFrame:
    stat_exprs = [
        f"{statistic} AS {statistic.removesuffix('_value')}" for statistic in STATISTICS
    ]
    wide_df = describe(df, numeric_columns(df)).selectExpr(
        "column_name", "double(n_values) AS count", *stat_exprs
    )
    return wide_df.unpivot("column_name", None, "statistic", value_col)
