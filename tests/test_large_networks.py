"""Tests for neural networks on tables too large for row-level MLlib training. All labels are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from cabinpulse.models import network


def test_lbfgs_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert network.minimise_lbfgs(
        rosenbrock, np.array([-1.2, 1.0]), 50, 1e-8
    ) == pytest.approx([1, 1], abs=1e-6)


@pytest.mark.parametrize("n_texts, n_numbers", [(2, 4), (0, 2), (1, 0)])
def test_grouped_loss_and_gradient_match_row_level_reference(n_texts, n_numbers):
    rng = np.random.default_rng(4)
    bins = rng.integers(3, size=(90, 3))
    labels = rng.integers(3, size=90)
    numeric_features = rng.random((90, n_numbers))
    weights = [
        rng.normal(size=shape)
        for shape in [(3 * n_texts, 5), (n_numbers, 5), 5, (3, 5), 3]
    ]
    inputs = np.hstack([*np.eye(3)[bins.T[:n_texts]], numeric_features])

    def compute_reference_loss():
        hidden = 1 / (1 + np.exp(-inputs @ np.vstack(weights[:2]) - weights[2]))
        exp_logits = np.exp(hidden @ weights[3].T + weights[4])
        return -np.log(exp_logits[np.arange(90), labels] / exp_logits.sum(axis=1)).sum()

    expected = [90, compute_reference_loss()]
    for weight_array in weights:
        for index in np.ndindex(weight_array.shape):
            weight_array[index] += 1e-7
            expected.append((compute_reference_loss() - expected[1]) / 1e-7)
            weight_array[index] -= 1e-7
    columns = [
        bins.tolist(),
        pa.array(numeric_features.tolist(), pa.list_(pa.float64())),
        labels * 1.0,
    ]
    [block] = network._iter_grouped_blocks(
        n_texts, [pa.record_batch(columns, ["bins", "numbers", "label"])]
    )
    actual = network._compute_loss_and_gradient(
        network.Network(3 * np.arange(n_texts), *weights), block
    )
    assert actual == pytest.approx(expected, abs=1e-4)
