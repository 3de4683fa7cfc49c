"""Queries that train and evaluate the baseline random forest."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import BooleanType

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.config import ForestParams, Parameters
from cabinpulse.functions.columns import is_complete
from cabinpulse.functions.statistics import CONFUSION_COUNTS
from cabinpulse.jobs import baseline
from cabinpulse.jobs.stages import Stages
from cabinpulse.models.baseline import fit_forest
from cabinpulse.models.forest import ForestWithCodeTable
from cabinpulse.models.importance import compute_permutation_importance
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.models.serving import with_prediction
from cabinpulse.operators.metrics import classification_report
from cabinpulse.operators.requests import (
    join_latest_outcomes,
    parse_and_validate_requests,
)
from cabinpulse.operators.split import filter_split
from cabinpulse.schema import DOUBLE, FEATURES, LABEL, LONG, TEXT, build_schema
from cabinpulse.sizing import create_local_dataframe, spread
from cabinpulse.sources.tables import read_table, table_path
from cabinpulse.workspace import Workspace

_REPORT = {**dict.fromkeys(CONFUSION_COUNTS, LONG), "accuracy": DOUBLE, "f1": DOUBLE}


def model_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Fit and save the baseline forest from the stored training set, and return its validation predictions."""
    workspace = Workspace.at(spark, output_dir)
    baseline.train(
        read_table(spark, data_dir, "model_inputs"), workspace, LABEL, params
    )
    return workspace.read(baseline.VAL_PREDICTIONS)


def model_evaluation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest saved forest's validation confusion counts, accuracy and F1, and log the run."""
    model_inputs = read_table(spark, data_dir, "model_inputs")
    report = baseline.evaluate(
        model_inputs, ModelRegistry(spark, data_dir), Workspace.at(spark, output_dir)
    )
    return create_local_dataframe(
        spark, [report], build_schema(model_id=LONG, n_rows=LONG, **_REPORT)
    )


def final_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest saved forest on the test set, which is held out from training and model selection.

    ``accuracy_margin`` is the half-width of a 95% confidence interval: smaller differences between models are noise.
    """
    test_df = filter_split(read_table(spark, data_dir, "model_inputs"), "test")
    registry = ModelRegistry(spark, data_dir)
    version = registry.newest_save()
    report = classification_report(
        with_prediction(test_df, registry.load(version)),
        [],
        col(LABEL),
        col("prediction"),
    )
    margin_expr = (
        "1.96 * sqrt(accuracy * (1 - accuracy) / nullif(n_rows, 0)) AS accuracy_margin"
    )
    return report.selectExpr(
        f"bigint({version['model_id']}) AS model_id", "*", margin_expr
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in the current model's validation accuracy when each feature is permuted."""
    val_df = filter_split(read_table(spark, data_dir, "model_inputs"), "val")
    return compute_permutation_importance(
        val_df, ModelRegistry(spark, data_dir).load_newest(), FEATURES
    )


def retrain_on_outcomes_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Retrain the forest with labelled requests added, and promote it only if it outperforms the current model."""
    workspace = Workspace.at(spark, output_dir)
    registry = ModelRegistry(spark, workspace.root)
    registry.take_over(ModelRegistry(spark, data_dir))
    validated_df = parse_and_validate_requests(
        spread(read_table(spark, data_dir, "score_requests"))
    )
    joined_df = join_latest_outcomes(
        validated_df, read_table(spark, data_dir, "request_outcomes")
    )
    labelled_df = joined_df.filter(is_complete([*FEATURES, LABEL]))
    report = baseline.retrain(
        read_table(spark, data_dir, "model_inputs"),
        labelled_df,
        registry,
        workspace,
        params,
    )
    long_fields = dict.fromkeys(("old_model_id", "n_added", "n_train", "n_val"), LONG)
    schema = build_schema(
        **long_fields, old_f1=DOUBLE, **_REPORT, replaced=BooleanType()
    )
    return create_local_dataframe(spark, [report | {"n_val": report["n_rows"]}], schema)


def baseline_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: Parameters = Parameters(),
) -> DataFrame:
    """Run the default job, from raw table to saved and evaluated forest; return split sizes and validation metrics."""
    reports = Stages(
        Workspace.at(spark, output_dir), params, table_path(data_dir, "surveys")
    ).run("baseline")
    schema = build_schema(n_train=LONG, n_val=LONG, n_test=LONG, **_REPORT)
    return create_local_dataframe(
        spark, [reports["split"] | reports["evaluate"]], schema
    )


def full_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: Parameters = Parameters(),
) -> DataFrame:
    """Run the baseline job and then a model search on the same split, so that their metrics are comparable."""
    reports = Stages(
        Workspace.at(spark, output_dir), params, table_path(data_dir, "surveys")
    ).run("full")
    records = [
        {
            "stage": "baseline",
            **reports["split"],
            **reports["train"],
            **reports["evaluate"],
        },
        {"stage": "automl", **reports["split"], **reports["search"]["leaderboard"][0]},
    ]
    return create_local_dataframe(
        spark,
        records,
        build_schema(stage=TEXT, model_name=TEXT, n_train=LONG, n_val=LONG, **_REPORT),
    )


def train_on_synthetic(
    spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()
) -> DataFrame:
    """Train one forest on real data and one on synthetic data, and compare them on the real validation set."""
    model_inputs = read_table(spark, data_dir, "model_inputs")
    synthetic_df = read_table(spark, data_dir, "synthetic_rows").filter(
        col(LABEL).isin(0, 1)
    )

    def fit_and_evaluate(source: str, train_df: DataFrame) -> DataFrame:
        forest = ForestWithCodeTable.from_nodes(
            *fit_forest(train_df, FEATURES, LABEL, params)
        )
        scored_df = with_prediction(filter_split(model_inputs, "val"), forest)
        return classification_report(
            scored_df, [], col(LABEL), col("prediction")
        ).select(
            lit(source).alias("source"),
            train_df.agg(count("*")).scalar().alias("n_train"),
            col("n_rows").alias("n_val"),
            *_REPORT,
        )

    tasks = [
        partial(fit_and_evaluate, "real", filter_split(model_inputs, "train")),
        partial(fit_and_evaluate, "synthetic", synthetic_df),
    ]
    return reduce(DataFrame.unionByName, run_in_parallel(spark, tasks))
