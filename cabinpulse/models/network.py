"""Single-hidden-layer neural networks for large tables: MLlib's model, loss and solver, on packed row blocks.

Each L-BFGS iteration sums the gradient over all rows. Blocks group their rows by category codes and label,
which avoids one-hot encoding, so a pass costs only a few float32 matrix multiplications.
"""

from __future__ import annotations

import io
import math
import operator
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cabinpulse.models.blocks import (
    as_estimates,
    as_matrix,
    cached_blocks,
    estimate_type,
)
from cabinpulse.models.features import FeatureSpace
from cabinpulse.session import ship_package
from cabinpulse.sizing import max_broadcast_bytes
from cabinpulse.sources import files

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_ITERATIONS = 20

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class Network:
    """A neural network with a sigmoid hidden layer and a softmax output.

    ``effects`` has one row per category code, and ``first_codes`` holds each categorical feature's row offset.
    """

    first_codes: np.ndarray
    effects: np.ndarray
    slopes: np.ndarray
    hidden_bias: np.ndarray
    votes: np.ndarray
    class_bias: np.ndarray

    def score(self, df: DataFrame, name: str) -> DataFrame:
        ship_package(df.sparkSession)
        broadcast_network = df.sparkSession.sparkContext.broadcast(self)

        @arrow_udf(estimate_type(len(self.class_bias)))
        def predict_probabilities(bins: pa.Array, numeric_values: pa.Array) -> pa.Array:
            codes = as_matrix(bins)[:, : len(broadcast_network.value.first_codes)]
            return as_estimates(
                np.exp(
                    broadcast_network.value.forward(
                        codes, 1, as_matrix(numeric_values)
                    )[1]
                ).T
            )

        return df.withColumn(name, predict_probabilities("bins", "numbers"))

    def forward(
        self,
        codes: np.ndarray,
        group_sizes: np.ndarray | int,
        numeric_values: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations (rows x units) and log probabilities (classes x rows).

        Each row of ``codes`` applies to ``group_sizes`` consecutive input rows.
        """
        hidden = numeric_values @ self.slopes
        hidden += np.repeat(
            self.effects[codes + self.first_codes].sum(axis=1) + self.hidden_bias,
            group_sizes,
            axis=0,
        )
        # Compute the sigmoid in place, using tanh to avoid overflow.
        hidden *= 0.5
        np.tanh(hidden, out=hidden)
        hidden += 1
        hidden *= 0.5
        logits = self.votes @ hidden.T + self.class_bias[:, None]
        logits -= logits.max(axis=0)
        return hidden, logits - np.log(np.exp(logits).sum(axis=0))

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **asdict(self))
        files.write_bytes(spark, f"{path}/network.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        return cls(
            **np.load(io.BytesIO(files.read_bytes(spark, f"{path}/network.npz")))
        )


class GroupedRows(NamedTuple):
    """A block of rows grouped by ``codes`` and ``labels``. ``numbers`` holds each row's values, ordered by group."""

    codes: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray


def fit_network(
    train_df: DataFrame,
    space: FeatureSpace,
    n_hidden: int,
    n_classes: int,
    max_iter: int,
    tolerance: float,
    seed: int,
) -> Network:
    """Fit on ``bins``, ``numbers`` and ``label`` by minimising mean cross-entropy. Unseen categories have no effect."""
    code_offsets = np.cumsum([0, *space.code_counts])
    n_numeric = 2 * len(space.scales)
    shapes = [
        (code_offsets[-1], n_hidden),
        (n_numeric, n_hidden),
        (n_hidden,),
        (n_classes, n_hidden),
        (n_classes,),
    ]
    rng = np.random.default_rng(seed % 2**64)
    fan_ins = [space.n_scaled] * 3 + [n_hidden] * 2
    initial_weights = [
        rng.uniform(-2.4, 2.4, shape) / math.sqrt(fan_in)
        for shape, fan_in in zip(shapes, fan_ins)
    ]
    initial_weights[0][code_offsets[1:] - 1] = 0

    def build_network(weights: np.ndarray) -> Network:
        parts = np.split(
            weights, np.cumsum([part.size for part in initial_weights[:-1]])
        )
        return Network(
            code_offsets[:-1],
            *[part.reshape(shape) for part, shape in zip(parts, shapes)],
        )

    with cache_grouped_rows(train_df, space) as blocks:
        # Partially aggregate the gradients on the executors when their total size is large.
        depth = (
            1
            if _flatten_arrays(initial_weights).nbytes * blocks.getNumPartitions()
            <= max_broadcast_bytes(train_df.sparkSession)
            else 2
        )

        def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            block_sums = blocks.map(
                partial(
                    _compute_loss_and_gradient,
                    build_network(weights.astype(np.float32)),
                )
            )
            totals = block_sums.treeReduce(operator.add, depth)
            return totals[1] / totals[0], totals[2:] / totals[0]

        return build_network(
            minimise_lbfgs(
                evaluate_objective,
                _flatten_arrays(initial_weights),
                max_iter,
                tolerance,
            )
        )


def cache_grouped_rows(
    df: DataFrame, space: FeatureSpace
) -> AbstractContextManager[RDD]:
    """Cache ``bins``, ``numbers`` and ``label`` on the executors as ``GroupedRows`` blocks."""
    return cached_blocks(
        df.select("bins", "numbers", "label"),
        partial(_iter_grouped_blocks, len(space.categories)),
    )


def _flatten_arrays(parts: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.ravel(part) for part in parts], dtype=float)


def _iter_grouped_blocks(
    n_texts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[GroupedRows]:
    for batch in batches:
        keys = np.column_stack(
            [
                as_matrix(batch["bins"])[:, :n_texts],
                batch["label"].to_numpy().astype(np.int32),
            ]
        )
        order = np.lexsort(keys.T)
        group_starts = np.flatnonzero(
            np.diff(keys[order], axis=0, prepend=-1).any(axis=1)
        )
        group_keys = keys[order[group_starts]]
        group_sizes = np.diff(group_starts, append=len(order))
        yield GroupedRows(
            group_keys[:, :-1],
            group_keys[:, -1],
            group_sizes,
            as_matrix(batch["numbers"])[order].astype(np.float32),
        )


def _compute_loss_and_gradient(network: Network, block: GroupedRows) -> np.ndarray:
    """Return the block's row count, total loss and gradient as one flat array."""
    hidden, log_probs = network.forward(block.codes, block.sizes, block.numbers)
    one_hot_labels = (
        np.repeat(block.labels, block.sizes) == np.arange(len(log_probs))[:, None]
    )
    logit_grad = np.exp(log_probs) - one_hot_labels
    output_weight_grad = logit_grad @ hidden
    hidden_grad = logit_grad.T @ network.votes
    hidden_grad *= hidden
    hidden_grad *= np.subtract(1, hidden, out=hidden)
    group_grad = np.add.reduceat(hidden_grad, np.cumsum(block.sizes) - block.sizes)
    effects_grad = np.zeros(network.effects.shape)
    np.add.at(
        effects_grad,
        block.codes + network.first_codes,
        group_grad[:, None].astype(float),
    )
    gradient = [
        effects_grad,
        block.numbers.T @ hidden_grad,
        group_grad.sum(axis=0),
        output_weight_grad,
        logit_grad.sum(axis=1),
    ]
    return _flatten_arrays(
        [
            np.array([len(hidden), -(log_probs * one_hot_labels).sum(dtype=float)]),
            *gradient,
        ]
    )


def minimise_lbfgs(
    objective: Objective, point: np.ndarray, max_iter: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS from ``point``, stopping early if the gradient norm is within ``tolerance`` or the loss stalls."""
    (loss, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= tolerance:
            break
        step, new_loss, new_gradient = _wolfe_line_search(
            objective,
            point,
            loss,
            gradient,
            _compute_search_direction(gradient, history),
        )
        if not new_loss < loss:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the descent direction, using the two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _wolfe_line_search(
    objective: Objective,
    point: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Bisect or double the step size until it satisfies the weak Wolfe conditions."""
    slope = gradient @ direction
    lower_bound = 0.0
    upper_bound = math.inf
    step_size = 1.0
    for _ in range(_MAX_LINE_SEARCH_ITERATIONS):
        step = step_size * direction
        new_loss, new_gradient = objective(point + step)
        if not new_loss <= loss + 1e-4 * step_size * slope:
            upper_bound = step_size
        elif new_gradient @ direction < 0.9 * slope:
            lower_bound = step_size
        else:
            break
        step_size = (
            2 * step_size
            if upper_bound == math.inf
            else (lower_bound + upper_bound) / 2
        )
    return step, new_loss, new_gradient
