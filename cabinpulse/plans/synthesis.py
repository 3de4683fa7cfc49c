"""Queries that fit a Gaussian copula, sample synthetic data from it, and evaluate synthetic data against real data.

The real data is ``model_inputs`` across all splits. Comparisons exclude rows with missing values.
"""

from dataclasses import asdict
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.config import SEED, SynthesisParams
from cabinpulse.functions.columns import is_complete, nan_to_null, numeric_columns
from cabinpulse.jobs import synthetic
from cabinpulse.operators.profile import describe
from cabinpulse.operators.reshape import value_counts
from cabinpulse.schema import (
    DOUBLE,
    FEATURES,
    LABEL,
    LONG,
    NUMERIC_FEATURES,
    SURVEYS,
    SYNTHETIC_ROWS,
    TEXT,
    build_schema,
)
from cabinpulse.scratch import checkpoint, staged
from cabinpulse.sizing import create_local_dataframe
from cabinpulse.sources.tables import read_csv, read_table, write_csv
from cabinpulse.synthesis import marginals
from cabinpulse.synthesis.beta import MARGINS, fit_betas
from cabinpulse.synthesis.copula import MARGINALS, SYNTHETIC_ID, Copula, NormalScores
from cabinpulse.synthesis.quality import SCORES, QualityEvaluator
from cabinpulse.synthesis.roles import PREPARED_ROLES, ColumnRoles, detect_roles
from cabinpulse.workspace import Report, Workspace


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each intake column as datetime, categorical, ID or numerical based on its type and values."""
    return detect_roles(read_table(spark, data_dir, "survey_intake"))


def copula_numeric_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1,001 exact quantiles per numeric feature, used as knots for interpolating synthetic values."""
    return marginals.knots(
        marginals.compute_numeric_intervals(_real(spark, data_dir), NUMERIC_FEATURES)
    )


def copula_category_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to its subinterval of [0, 1] in the copula, with width equal to its relative frequency."""
    intervals_df = marginals.compute_category_intervals(
        _real(spark, data_dir), PREPARED_ROLES.categorical
    )
    return intervals_df.withColumnsRenamed({"value": "category", "n": "n_rows"})


def copula_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of normal scores for each column pair, using complete rows only."""
    columns = PREPARED_ROLES.columns
    complete_df = nan_to_null(_real(spark, data_dir)).filter(is_complete(columns))
    matrix, n_rows = NormalScores(complete_df, PREPARED_ROLES).correlation()
    pairs = [
        {
            "column_a": a,
            "column_b": b,
            "n_rows": n_rows,
            "correlation": matrix[columns.index(a), columns.index(b)],
        }
        for a, b in combinations(sorted(columns), 2)
    ]
    return create_local_dataframe(
        spark,
        pairs,
        build_schema(column_a=TEXT, column_b=TEXT, n_rows=LONG, correlation=DOUBLE),
    )


def parametric_marginal_fit(
    spark: SparkSession, data_dir: str, margins: tuple[float, float] = MARGINS
) -> DataFrame:
    """Fit a beta distribution (alpha, beta, loc, scale) to each numeric feature by maximum likelihood.

    ``margins`` gives the minimum and maximum distance from each support bound to the data, in multiples of the
    data range. The last two columns report whether a limit was hit, a sign that no beta distribution fits well.
    """
    counts_df = checkpoint(
        value_counts(_real(spark, data_dir), NUMERIC_FEATURES, DOUBLE)
    )
    fits = [
        {"column_name": name, **asdict(fit)}
        for name, fit in fit_betas(counts_df, margins).items()
    ]
    double_fields = dict.fromkeys(
        ("alpha", "beta", "loc", "scale", "log_likelihood"), DOUBLE
    )
    schema = build_schema(
        column_name=TEXT,
        n_values=LONG,
        **double_fields,
        lower_margin_hit=TEXT,
        upper_margin_hit=TEXT
    )
    return create_local_dataframe(spark, fits, schema)


def synthesize_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample rows from a copula fitted to the real data and write them as CSV. Defaults to the real row count."""
    copula = Copula.fit(_real(spark, data_dir), PREPARED_ROLES)
    synthetic_df = staged(
        copula.draw(copula.n_fitted if n_rows is None else n_rows, seed)
    )
    write_csv(
        synthetic_df, Workspace.at(spark, output_dir).path(synthetic.SYNTHETIC_CSV)
    )
    return synthetic_df


def synthesize_deliveries_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "survey_intake",
    n_rows: int | None = None,
) -> DataFrame:
    """Synthesize a raw table (the survey intake by default) with new IDs and timestamps within the real range."""
    return synthetic.synthesize_table(
        read_table(spark, data_dir, table), Workspace.at(spark, output_dir), n_rows
    )


def keyed_table_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the intake table against the raw surveys for key uniqueness, valid values and matching columns."""
    real_df, intake_df = (
        read_table(spark, data_dir, name) for name in ("surveys", "survey_intake")
    )
    shared_columns_df = real_df.select(
        *[name for name in real_df.columns if name in intake_df.columns]
    )
    roles = ColumnRoles.detect(shared_columns_df, keys=["survey_id"], find_ids=True)
    real_df, intake_df = (
        nan_to_null(df).filter(is_complete(df.columns)) for df in (real_df, intake_df)
    )
    return QualityEvaluator(real_df, intake_df, roles).diagnosis()


def synthetic_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_rows: int = 500
) -> DataFrame:
    """Write synthetic rows to CSV, evaluate the reloaded file, and record the run."""
    real_df = _real(spark, data_dir)
    workspace = Workspace.at(spark, output_dir)
    report = synthetic.generate(
        real_df, workspace, SynthesisParams(n_rows)
    ) | synthetic.evaluate_synthetic_data(real_df, workspace)
    schema = build_schema(
        n_real=LONG,
        n_real_complete=LONG,
        n_samples=LONG,
        diagnostic_score=DOUBLE,
        quality_score=DOUBLE,
    )
    return create_local_dataframe(spark, [report], schema)


def compare_marginal_families(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Score a full-size synthetic table for each family of numeric marginals to help choose between them.

    Beta distributions are compact and reveal little about individual passengers; quantiles fit the data closely.
    """
    real_df = _real(spark, data_dir)

    def evaluate_marginal(marginal: str) -> Report:
        copula = Copula.fit(real_df, PREPARED_ROLES, marginal)
        synthetic_df = staged(copula.draw(copula.n_fitted, seed).drop(SYNTHETIC_ID))
        return {
            "marginal": marginal,
            **QualityEvaluator(real_df, synthetic_df, PREPARED_ROLES).scores(),
        }

    reports = run_in_parallel(
        spark, [partial(evaluate_marginal, marginal) for marginal in MARGINALS]
    )
    return create_local_dataframe(
        spark, reports, build_schema(marginal=TEXT, **dict.fromkeys(SCORES, DOUBLE))
    )


def synthetic_preview_job(
    spark: SparkSession, data_dir: str, n_rows: int = 1000
) -> DataFrame:
    """Fit a copula to 500 sampled raw rows and compare its synthetic rows' statistics with the full raw table's."""
    return synthetic.Preview(
        read_table(spark, data_dir, "surveys", if_absent=SURVEYS)
    ).statistics(n_rows)


def synthetic_csv_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip ``synthetic_rows`` through CSV. Empty strings become null; all other values are preserved."""
    path = Workspace.at(spark, output_dir).path(synthetic.SYNTHETIC_CSV)
    write_csv(
        read_table(spark, data_dir, "synthetic_rows").select(*SYNTHETIC_ROWS.names),
        path,
    )
    return read_csv(spark, path, SYNTHETIC_ROWS, missing_ok=True)


def real_vs_synthetic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for real and synthetic numeric columns, skipping missing values per column."""

    def describe_dataset(dataset_name: str, df: DataFrame) -> DataFrame:
        return (
            describe(df, numeric_columns(df))
            .drop("n_rows")
            .select(lit(dataset_name).alias("side"), "*")
        )

    datasets = {
        "real": _real(spark, data_dir),
        "synthetic": _delivered(spark, data_dir),
    }
    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(describe_dataset, *item) for item in datasets.items()]
        ),
    )


def synthetic_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each synthetic column's values that fall within the real range or category set."""
    return _build_comparison(spark, data_dir).validity()


def column_shape_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of each column's synthetic and real distributions, from 0 to 1."""
    return _build_comparison(spark, data_dir).shapes()


def approx_column_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate numeric shape scores to within 0.003 using sketches, for high-cardinality columns."""
    return _build_comparison(spark, data_dir).approx_shapes()


def pair_correlation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well the synthetic data preserves the correlation of each pair of numeric columns."""
    return _build_comparison(spark, data_dir).correlations()


def pair_contingency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well the synthetic data preserves each categorical column's joint distribution with every other column."""
    return _build_comparison(spark, data_dir).contingencies()


def synthetic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the diagnostic and quality scores of ``synthetic_rows``, with their components, and record the run."""
    workspace = Workspace.at(spark, output_dir)
    report = synthetic.judge(
        _real(spark, data_dir), _delivered(spark, data_dir), PREPARED_ROLES, workspace
    )
    return create_local_dataframe(
        spark, [report], build_schema(**dict.fromkeys(SCORES, DOUBLE))
    )


def _real(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_inputs").select(*FEATURES, LABEL)


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "synthetic_rows").drop("line_id")


def _build_comparison(spark: SparkSession, data_dir: str) -> QualityEvaluator:
    return QualityEvaluator(
        _real(spark, data_dir), _delivered(spark, data_dir), PREPARED_ROLES
    )
