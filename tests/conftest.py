import os
from collections.abc import Iterator

import pytest
from pyspark.ml import classification, regression
from pyspark.sql import SparkSession

from cabinpulse.session import build_session
from cabinpulse.sizing import MLLIB_ROWS_SETTING
from cabinpulse.workspace import Workspace
from tests.support import TINY_LIMITS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with a half-hour offset and DST to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture
def beyond_mllib(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Treat every table as exceeding the MLlib row limit, and fail if an MLlib random forest or MLP is fitted."""
    forests = (classification.RandomForestClassifier, regression.RandomForestRegressor)
    for estimator in (*forests, classification.MultilayerPerceptronClassifier):
        monkeypatch.setattr(
            estimator,
            "fit",
            lambda *_: pytest.fail("A large table was fitted row by row"),
        )
    with settings(spark, {MLLIB_ROWS_SETTING: 0}):
        yield


@pytest.fixture(params=["small", "large"])
def both_plans(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
