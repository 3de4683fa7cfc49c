"""Model registry backed by a directory with the ``saved_models`` and ``forest_nodes`` tables.

The latest version, by ``saved_at`` and then ``model_id``, is the active one. There is no fallback to older versions.
A version is either a forest or a reference to a search winner in its model directory. A forest's category codes
are stored inline, or in ``forest_codes`` if they are too large for one row; ``ModelRegistry.codes`` reads both.

Tables are append-only and the version row is written last, so an interrupted write leaves the previous model active.
"""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    nullif,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType

from cabinpulse.models.ensembles import Model
from cabinpulse.models.forest import Forest, ForestWithCodeTable
from cabinpulse.models.predictor import ModelFolder, Predictor
from cabinpulse.models.trees import MAX_NODES, NODE_COLUMNS
from cabinpulse.schema import DOUBLE, INT, LONG, TEXT, TIME, build_schema
from cabinpulse.sizing import (
    max_broadcast_bytes,
    collect_at_most,
    fits_broadcast,
    collect_single_record,
    create_local_dataframe,
)
from cabinpulse.sources import files
from cabinpulse.sources.tables import table_path

logger = logging.getLogger(__name__)

SAVED_MODELS = build_schema(
    model_id=LONG,
    saved_at=TIME,
    readable=BooleanType(),
    model_name=TEXT,
    model_type=TEXT,
    problem_type=TEXT,
    label_column=TEXT,
    eval_metric=TEXT,
    model_path=TEXT,
    features=ArrayType(TEXT),
    category_codes=ArrayType(build_schema(feature=TEXT, category=TEXT, code=INT)),
)
FOREST_NODES = build_schema(
    model_id=LONG,
    tree_no=INT,
    node_no=INT,
    feature=TEXT,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    p_satisfied=DOUBLE,
)
FOREST_CODES = build_schema(model_id=LONG, feature=TEXT, category=TEXT, code=LONG)
_TABLES = {
    "forest_codes": FOREST_CODES,
    "forest_nodes": FOREST_NODES,
    "saved_models": SAVED_MODELS,
}

FOREST, SEARCH_WINNER = "forest", "search_winner"

# Defaults the service reports for a version without a name or path, and the service's working directory.
DEFAULT_MODEL_NAME = "automl"
DEFAULT_MODEL_PATH = "models/automl"
APPLICATION_ROOT = "/srv/app/"

_SAVES_PER_GROUP = 16

ModelVersion = dict[str, Any]


class ModelUnavailableError(RuntimeError):
    """Raised when no model version exists or the requested one is unreadable."""


class ModelRegistry:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @property
    def saves(self) -> DataFrame:
        return self._table("saved_models")

    @property
    def nodes(self) -> DataFrame:
        return self._table("forest_nodes")

    def newest(self, forests_only: bool = False) -> DataFrame:
        """Return the latest version, optionally among forests only, as a DataFrame of at most one row."""
        versions_df = (
            self.saves.filter(~col("model_type").eqNullSafe(SEARCH_WINNER))
            if forests_only
            else self.saves
        )
        return versions_df.orderBy(desc("saved_at"), desc("model_id")).limit(1)

    def newest_save(self, forests_only: bool = False) -> ModelVersion | None:
        return next(iter(self._fetch(self.newest(forests_only))), None)

    def in_groups(self, model_ids_df: DataFrame) -> Iterator[list[ModelVersion]]:
        """Yield the versions whose ``model_id`` is in ``model_ids_df``, in batches small enough to load together."""
        selected_df = self.saves.select("model_id").join(
            model_ids_df.select("model_id").distinct(), "model_id", "semi"
        )
        node_counts_df = selected_df.join(
            self.nodes.groupBy("model_id").count(), "model_id", "left"
        ).fillna(0)
        batch = {}
        for model_id, n_nodes in node_counts_df.toLocalIterator():
            if batch and (
                len(batch) == _SAVES_PER_GROUP
                or sum(batch.values()) + n_nodes > MAX_NODES
            ):
                yield self._fetch(self.saves.filter(col("model_id").isin(*batch)))
                batch = {}
            batch[model_id] = n_nodes
        yield self._fetch(self.saves.filter(col("model_id").isin(list(batch))))

    def codes(self, save: ModelVersion | None) -> DataFrame:
        """Return a version's ``feature``, ``category`` and ``code`` mapping, regardless of where it is stored."""
        if save and save["model_type"] == SEARCH_WINNER:
            categories = ModelFolder.open(
                self.spark, save["model_path"]
            ).space.categories
            entries = [
                (name, category, code)
                for name in categories
                for code, category in enumerate(categories[name])
            ]
            return self.spark.createDataFrame(entries, FOREST_CODES[1:])
        model_filter = col("model_id") == (save["model_id"] if save else None)
        overflow_codes_df = (
            self._table("forest_codes").filter(model_filter).drop("model_id")
        )
        return (
            self.saves.filter(model_filter)
            .select(inline("category_codes"))
            .unionByName(overflow_codes_df)
        )

    def load(self, save: ModelVersion | None) -> Model:
        if save is None:
            raise ModelUnavailableError(f"No model is saved in {self.folder}")
        if not save["readable"]:
            raise ModelUnavailableError(
                f"Model {save['model_id']} in {self.folder} is not readable"
            )
        if save["model_type"] == SEARCH_WINNER:
            return Predictor.load(self.spark, save["model_path"], save["model_name"])
        model_filter = col("model_id") == save["model_id"]
        nodes = collect_at_most(
            self.nodes.filter(model_filter).select(*NODE_COLUMNS),
            MAX_NODES,
            "nodes in one model",
        )
        if not save["category_codes"]:
            return ForestWithCodeTable.from_nodes(nodes, self.codes(save))
        codes = defaultdict(dict)
        for entry in save["category_codes"]:
            codes[entry["feature"]][entry["category"]] = entry["code"]
        return Forest.from_nodes(nodes, dict(codes))

    def load_newest(self) -> Model:
        return self.load(self.newest_save())

    def describe(self, application_root: str = APPLICATION_ROOT) -> DataFrame:
        """Return each version's metadata as the prediction service reports it. Details are null if it is unreadable."""
        path = col("model_path")
        has_features = array_size("features") > 0
        relative_path = when(
            path.startswith(application_root),
            substr(path, lit(len(application_root) + 1)),
        )
        details = {
            "model_name": coalesce(
                nullif("model_name", lit("")), lit(DEFAULT_MODEL_NAME)
            ),
            **{
                name: col(name)
                for name in (
                    "model_type",
                    "problem_type",
                    "label_column",
                    "eval_metric",
                )
            },
            "model_path": coalesce(relative_path, path, lit(DEFAULT_MODEL_PATH)),
            "feature_count": when(has_features, array_size("features")),
            "features": when(has_features, col("features")),
        }
        return self.saves.select(
            "model_id",
            (col("model_id") == self.newest().select("model_id").scalar()).alias(
                "is_current"
            ),
            col("readable").alias("loaded"),
            *[
                when(col("readable"), detail).alias(name)
                for name, detail in details.items()
            ],
        )

    def take_over(self, source: ModelRegistry) -> None:
        """Copy the versions in ``source`` that are missing from this registry."""
        for table in _TABLES:
            existing_ids_df = self._table(table).select("model_id").distinct()
            self._append(
                table, source._table(table).join(existing_ids_df, "model_id", "anti")
            )

    def add_forest(
        self,
        name: str,
        nodes: pa.Table,
        codes_df: DataFrame,
        features: Sequence[str],
        target: str,
    ) -> int:
        """Register a forest as the active model and return its ID."""
        version_stamp = self._next_stamp()
        model_id = lit(version_stamp["model_id"]).alias("model_id")
        codes_df = codes_df.select("feature", "category", "code")
        inline_codes = []
        if fits_broadcast(codes_df):
            inline_codes = codes_df.toArrow().to_pylist()
        else:
            self._append("forest_codes", codes_df.select(model_id, "*"))
        self._append(
            "forest_nodes",
            self.spark.createDataFrame(nodes)
            .select(model_id, *NODE_COLUMNS)
            .coalesce(1),
        )
        task_info = {
            "problem_type": "binary",
            "label_column": target,
            "eval_metric": "accuracy",
        }
        artifact_info = {
            "model_type": FOREST,
            "model_path": self.folder,
            "category_codes": inline_codes,
        }
        return self._add(
            version_stamp
            | task_info
            | artifact_info
            | {"model_name": name, "features": list(features)}
        )

    def add_winner(self, store: ModelFolder) -> int:
        """Register the model selected by a search as the active model and return its ID."""
        target = store.target
        task_info = {
            "problem_type": target.problem_type,
            "label_column": target.name,
            "eval_metric": store.eval_metric,
        }
        artifact_info = {
            "model_type": SEARCH_WINNER,
            "model_path": store.version_path,
            "category_codes": [],
        }
        model_info = {"model_name": store.chosen, "features": store.space.features}
        return self._add(self._next_stamp() | task_info | artifact_info | model_info)

    def _next_stamp(self) -> ModelVersion:
        """Return an ID and timestamp that sort after all existing versions, even with clock skew between machines."""
        last_id, last_time = collect_single_record(
            self.saves.agg(F.max("model_id"), F.max("saved_at"))
        ).values()
        model_id = time.time_ns()
        now = datetime.now(UTC).replace(tzinfo=None)
        return {
            "model_id": max(model_id, (last_id or 0) + 1),
            "saved_at": max(now, last_time or now),
        }

    def _add(self, save: ModelVersion) -> int:
        self._append(
            "saved_models",
            create_local_dataframe(
                self.spark, [save | {"readable": True}], SAVED_MODELS
            ).coalesce(1),
        )
        logger.info(
            "Model %d, %s, is now in use in %s",
            save["model_id"],
            save["model_name"],
            self.folder,
        )
        return save["model_id"]

    def _append(self, table: str, rows: DataFrame) -> None:
        rows.to(_TABLES[table]).write.mode("append").parquet(
            table_path(self.folder, table)
        )

    def _table(self, table: str) -> DataFrame:
        path = table_path(self.folder, table)
        schema = _TABLES[table]
        if files.exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return create_local_dataframe(self.spark, [], schema)

    def _fetch(self, versions_df: DataFrame) -> list[ModelVersion]:
        """Collect a few versions. Code lists too large to broadcast are omitted and read as a table when needed."""
        n_bytes = expr(
            "aggregate(category_codes, 0L, (n, entry) -> n + 32 + nvl(octet_length(entry.category), 0))"
        )
        codes = when(n_bytes <= max_broadcast_bytes(self.spark), col("category_codes"))
        return [
            row.asDict(recursive=True)
            for row in versions_df.withColumn("category_codes", codes).collect()
        ]
