"""A fitted model bundled with its feature space, and versioned storage for the models from a search."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml import classification, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.functions.columns import named
from cabinpulse.models.cell_forest import CellForest
from cabinpulse.models.ensembles import Bag, Blend, Model, Stack
from cabinpulse.models.extra_trees import ExtraTrees
from cabinpulse.models.families import MllibModel
from cabinpulse.models.features import FeatureSpace, repartition_by_bins
from cabinpulse.models.linear import AdditiveModel, LinearModel
from cabinpulse.models.network import Network
from cabinpulse.models.targets import Target
from cabinpulse.schema import LABEL
from cabinpulse.sources import files

MANIFEST_FILENAME = "predictor.json"

_MLLIB_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        classification.GBTClassificationModel,
        classification.MultilayerPerceptronClassificationModel,
        classification.RandomForestClassificationModel,
        regression.GBTRegressionModel,
        regression.RandomForestRegressionModel,
    )
}

_CUSTOM_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (ExtraTrees, CellForest, Network)
}

# Model types that are saved as separate files rather than inline in the manifest.
ModelComponent = MllibModel | ExtraTrees | CellForest | Network


@dataclass(frozen=True)
class Predictor:
    """Scores rows of raw feature columns, handling missing values and unseen categories.

    If ``moves_rows`` is set, rows are first repartitioned by their bins. This speeds up tree scoring on large
    tables, but is not supported on streaming DataFrames.
    """

    name: str
    space: FeatureSpace
    model: Model
    target: Target = Target(LABEL)
    eval_metric: str | None = None
    moves_rows: bool = False

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        binned_df = self.space.with_bins(df)
        encoded_df = self.space.with_vectors(
            repartition_by_bins(binned_df) if self.moves_rows else binned_df
        )
        return self.model.score(encoded_df, name).select(*map(named, df.columns), name)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` in the target's original labels or units, plus ``probability`` for classification."""
        return (
            self.score(df, "_estimate")
            .withColumns(self.target.outcome(col("_estimate")))
            .drop("_estimate")
        )

    def save(self, spark: SparkSession, model_dir: str) -> ModelFolder:
        """Save this as the active predictor in ``model_dir``, superseding any previous one."""
        return ModelFolder.save(spark, model_dir, self, {self.name: self.model}, {})

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, name: str | None = None
    ) -> Predictor:
        """Load the named model from ``model_dir``, defaulting to the active predictor."""
        store = ModelFolder.open(spark, model_dir)
        name = name or store.chosen
        return cls(
            name,
            store.space,
            store.models([name])[name],
            store.target,
            store.eval_metric,
        )


@dataclass(frozen=True)
class ModelFolder:
    """The saved models from one search, where ``chosen`` names the active predictor.

    Each save writes to a new version directory and updates the manifest last. The previous models
    keep serving until then, and stale files cannot end up in the new version.
    """

    spark: SparkSession
    path: str
    manifest: Mapping[str, Any]

    @classmethod
    def save(
        cls,
        spark: SparkSession,
        path: str,
        predictor: Predictor,
        models: Mapping[str, Model],
        metadata: Mapping[str, Any],
    ) -> ModelFolder:
        version = f"version-{time.time_ns()}"
        components = {}
        model_specs = {
            name: _outline(model, components) for name, model in models.items()
        }
        save_tasks = [
            partial(_save_part, spark, component, f"{path}/{version}/{component_id}")
            for component_id, component in components.values()
        ]
        manifest = {
            "chosen": predictor.name,
            "target": asdict(predictor.target),
            "eval_metric": predictor.eval_metric,
            "version": version,
            "parts": run_in_parallel(spark, save_tasks),
            "facts": metadata,
            "models": model_specs,
            "space": asdict(predictor.space),
        }
        # Write a per-version manifest so this version stays loadable after it is superseded.
        files.write_json(
            spark, f"{path}/{version}/{MANIFEST_FILENAME}", manifest | {"version": "."}
        )
        return cls(spark, path, manifest).choose(predictor.name)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ModelFolder:
        return cls(spark, path, files.read_json(spark, f"{path}/{MANIFEST_FILENAME}"))

    def choose(self, name: str) -> ModelFolder:
        updated_store = replace(self, manifest={**self.manifest, "chosen": name})
        files.write_json(
            self.spark, f"{self.path}/{MANIFEST_FILENAME}", updated_store.manifest
        )
        return updated_store

    def models(self, names: Iterable[str] | None = None) -> dict[str, Model]:
        """Load the named models, or all models by default. Shared components are read only once."""
        model_specs = {
            name: self.manifest["models"][name]
            for name in names or self.manifest["models"]
        }
        required_ids = set()
        for spec in model_specs.values():
            _assemble(spec, required_ids.add)
        class_names = self.manifest["parts"]
        load_tasks = [
            partial(
                _load_part,
                self.spark,
                class_names[component_id],
                f"{self.version_path}/{component_id}",
            )
            for component_id in required_ids
        ]
        components = dict(zip(required_ids, run_in_parallel(self.spark, load_tasks)))
        return {
            name: _assemble(spec, components.get) for name, spec in model_specs.items()
        }

    @property
    def version_path(self) -> str:
        return f"{self.path}/{self.manifest['version']}"

    @property
    def chosen(self) -> str:
        return self.manifest["chosen"]

    @property
    def facts(self) -> Mapping[str, Any]:
        return self.manifest["facts"]

    @property
    def eval_metric(self) -> str | None:
        return self.manifest["eval_metric"]

    @property
    def space(self) -> FeatureSpace:
        return FeatureSpace(**self.manifest["space"])

    @property
    def target(self) -> Target:
        return Target(**self.manifest["target"])


def has_predictor(spark: SparkSession, model_dir: str) -> bool:
    return files.exists(spark, f"{model_dir}/{MANIFEST_FILENAME}")


def _save_part(spark: SparkSession, part: ModelComponent, path: str) -> str:
    if not isinstance(part, MllibModel):
        part.save(spark, path)
        return type(part).__name__
    part.fitted.save(path)
    return type(part.fitted).__name__


def _load_part(spark: SparkSession, kind: str, path: str) -> ModelComponent:
    return (
        _CUSTOM_MODEL_CLASSES[kind].load(spark, path)
        if kind in _CUSTOM_MODEL_CLASSES
        else MllibModel(_MLLIB_CLASSES[kind].load(path))
    )


def _outline(
    model: Model, parts: dict[int, tuple[int, ModelComponent]]
) -> dict[str, Any]:
    """Return a JSON-serialisable model spec. Each component is registered once in ``parts`` and referenced by ID."""
    serialise = partial(_outline, parts=parts)
    match model:
        case Bag(members):
            return {"bag": [serialise(member) for member in members]}
        case Blend(members, weights):
            return {
                "blend": {name: serialise(member) for name, member in members.items()},
                "weights": dict(weights),
            }
        case Stack(members, meta_model):
            return {
                "stack": [serialise(member) for member in members],
                "top": serialise(meta_model),
            }
        case LinearModel():
            return {"linear": asdict(model)}
        case AdditiveModel():
            return {"additive": asdict(model)}
    component_id, _ = parts.setdefault(id(model), (len(parts), model))
    return {"part": component_id}


def _assemble(
    outline: dict[str, Any], part: Callable[[int], ModelComponent | None]
) -> Model:
    deserialise = partial(_assemble, part=part)
    match outline:
        case {"bag": members}:
            return Bag([deserialise(member) for member in members])
        case {"blend": members, "weights": weights}:
            return Blend(
                {name: deserialise(member) for name, member in members.items()}, weights
            )
        case {"stack": members, "top": meta_model}:
            return Stack(
                [deserialise(member) for member in members], deserialise(meta_model)
            )
        case {"linear": fields}:
            return LinearModel(**fields)
        case {"additive": fields}:
            return AdditiveModel(**fields)
    return part(outline["part"])
