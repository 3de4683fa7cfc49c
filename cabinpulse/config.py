"""Job parameters and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

from cabinpulse.schema import LABEL

SEED = 42

Section = TypeVar("Section")


@dataclass(frozen=True)
class SplitParams:
    """Split fractions: ``holdout_share`` of all rows is held out; ``test_share`` of the holdout is the test set."""

    holdout_share: float = 0.30
    test_share: float = 0.50
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (0 < self.holdout_share < 1 and 0 < self.test_share < 1):
            raise ValueError(
                "holdout_share and test_share must lie strictly between 0 and 1"
            )


@dataclass(frozen=True)
class ForestParams:
    """Baseline random forest hyperparameters. Numeric features are binned at up to ``n_bins`` quantiles."""

    n_trees: int = 100
    max_depth: int = 10
    min_rows_to_split: int = 5
    n_bins: int = 32
    seed: int = SEED


@dataclass(frozen=True)
class SearchParams:
    """Model search parameters. ``time_limit`` is in seconds; if None, every candidate is fitted.

    If ``problem_type`` is unset, it is inferred from the target values as 'binary', 'multiclass' or 'regression'.
    For these, ``eval_metric`` defaults to F1, accuracy and RMSE respectively. All models are saved in
    ``model_folder``, which defaults to a folder in the workspace.
    """

    presets: str = "good_quality"
    time_limit: int | None = 300
    eval_metric: str | None = None
    problem_type: str | None = None
    model_folder: str | None = None
    replace_model: bool = True
    n_bins: int = 32
    seed: int = SEED

    @property
    def run_name(self) -> str:
        limit = "untimed" if self.time_limit is None else f"{self.time_limit}s"
        return f"automl-{self.presets}-{limit}"


@dataclass(frozen=True)
class SynthesisParams:
    """Synthetic data parameters: row count and marginal distribution ('empirical' or 'beta') of numeric columns."""

    n_rows: int = 100
    marginal: str = "empirical"
    seed: int = SEED


@dataclass(frozen=True)
class Parameters:
    """Top-level job configuration, excluding paths."""

    target: str = LABEL
    split: SplitParams = SplitParams()
    forest: ForestParams = ForestParams()
    search: SearchParams = SearchParams()
    synthesis: SynthesisParams = SynthesisParams()


def with_overrides(section: Section, overrides: Mapping[str, Any]) -> Section:
    """Return a copy of ``section`` with nested overrides applied. Unknown keys raise ``ValueError``."""
    unknown_keys = set(overrides) - {field.name for field in fields(section)}
    if unknown_keys:
        raise ValueError(
            f"Unknown parameters for {type(section).__name__}: {sorted(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        changes[name] = (
            with_overrides(current, value) if is_dataclass(current) else value
        )
    return replace(section, **changes)
