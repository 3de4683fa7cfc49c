"""Named job definitions. Each job is a sequence of stages that share data only through persisted outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cabinpulse.config import Parameters
from cabinpulse.jobs import (
    baseline,
    data_processing,
    profiling,
    scoring,
    search,
    synthetic,
)
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.models.serving import load_latest_for_serving
from cabinpulse.schema import ROW_ID
from cabinpulse.scratch import staged
from cabinpulse.sources.surveys import DEFAULT_TABLE, is_database, read_surveys
from cabinpulse.sources.tables import read_parquet
from cabinpulse.workspace import Report, Workspace

DEFAULT_JOB = "baseline"
JOBS = {
    "data_processing": ("prepare", "split"),
    "model_training": ("train",),
    "model_evaluation": ("evaluate",),
    "baseline": ("prepare", "split", "train", "evaluate"),
    "automl": ("search",),
    "ranking": ("rank",),
    "full": ("prepare", "split", "train", "evaluate", "search"),
    "synthetic": ("generate", "judge"),
    "profile": ("profile",),
    "score": ("score",),
}


@dataclass(frozen=True)
class Stages:
    """Pipeline stages for a workspace. ``source`` and ``table`` locate the raw data, or the requests for ``score``."""

    workspace: Workspace
    params: Parameters = Parameters()
    source: str | None = None
    table: str = DEFAULT_TABLE

    def run(
        self, job: str = DEFAULT_JOB, start_at: str | None = None
    ) -> dict[str, Report]:
        """Run a job, optionally resuming from the ``start_at`` stage, and return each stage's report."""
        if job not in JOBS:
            raise ValueError(f"Unknown job '{job}'; choose from {sorted(JOBS)}")
        stage_names = JOBS[job]
        if start_at and start_at not in stage_names:
            raise ValueError(
                f"The job '{job}' has no stage '{start_at}'; choose from {stage_names}"
            )
        start_index = stage_names.index(start_at) if start_at else 0
        return {name: getattr(self, name)() for name in stage_names[start_index:]}

    def prepare(self) -> Report:
        return data_processing.prepare_table(
            self._surveys(), self.workspace, self.params.target
        )

    def split(self) -> Report:
        return data_processing.split_table(
            self.workspace, self.params.target, self.params.split
        )

    def train(self) -> Report:
        return baseline.train(
            self._sets(), self.workspace, self.params.target, self.params.forest
        )

    def evaluate(self) -> Report:
        registry = ModelRegistry(self.workspace.spark, self.workspace.root)
        return baseline.evaluate(
            self._sets(), registry, self.workspace, self.params.target
        )

    def search(self) -> Report:
        return search.run_search(
            self._sets(), self.workspace, self.params.target, self.params.search
        ).report

    def rank(self) -> Report:
        return search.rank_saved_models(
            self._sets(),
            search.model_folder(self.workspace, self.params.search),
            self.workspace,
        )

    def generate(self) -> Report:
        return synthetic.generate(
            self._prepared(), self.workspace, self.params.synthesis
        )

    def judge(self) -> Report:
        return synthetic.evaluate_synthetic_data(self._prepared(), self.workspace)

    def profile(self) -> Report:
        return profiling.write_profile(self._surveys(missing_ok=True), self.workspace)

    def score(self) -> Report:
        requests_df = read_parquet(self.workspace.spark, self._source())
        registry = ModelRegistry(self.workspace.spark, self.workspace.root)
        scoring.publish_model_info(registry, self.workspace)
        responses_df = scoring.answer(
            requests_df, load_latest_for_serving(registry), self.workspace
        )
        return dict(responses_df.groupBy("status").count().collect())

    def _source(self) -> str:
        if not self.source:
            raise ValueError("This job needs the path of its source")
        return self.source

    def _surveys(self, missing_ok: bool = False) -> DataFrame:
        """Read the raw table. A database source is staged once so repeated scans are fast and consistent."""
        surveys_df = read_surveys(
            self.workspace.spark, self._source(), self.table, missing_ok
        )
        return staged(surveys_df) if is_database(self._source()) else surveys_df

    def _sets(self) -> DataFrame:
        return self.workspace.read_finished(data_processing.SPLITS)

    def _prepared(self) -> DataFrame:
        return self.workspace.read_finished(data_processing.PREPARED).drop(ROW_ID)
