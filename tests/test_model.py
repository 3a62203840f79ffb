"""Tests for the network's forward and backward passes, the model store and sharded training."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr
from pytest import approx

from tests import brute_force
from tickflow.model import network
from tickflow.model.network import (
    CHUNK_SIZE,
    compute_loss_and_gradient,
    init_model,
    predict,
)
from tickflow.model.store import InvalidModelError, ModelStore
from tickflow.session import create_local_dataframe

WINDOWS = np.random.default_rng(5).standard_normal((2 * CHUNK_SIZE + 3, 10, 3))
LABELS = WINDOWS[:, -1].mean(axis=1)
SAMPLE_SCHEMA = "symbol string, bar_idx bigint, series_length bigint, features array<array<double>>, y_test double"


def make_sample_rows(symbol, windows=WINDOWS):
    return [
        (symbol, 9 + n, 9 + len(windows), window.tolist(), LABELS[n])
        for n, window in enumerate(windows)
    ]


@pytest.fixture(scope="module")
def samples(spark):
    return create_local_dataframe(spark, make_sample_rows("A"), SAMPLE_SCHEMA)


def test_forward_pass_matches_reference_implementation(model):
    assert model.weights.size == 31051
    expected = [brute_force.network_output(model, window) for window in WINDOWS]
    assert predict(model.weights, WINDOWS) == approx(expected, abs=1e-13)


def test_gradient_of_each_tensor_matches_finite_differences(model):
    def compute_loss(weights):
        return np.sum((predict(weights, WINDOWS) - LABELS) ** 2)

    loss, gradient = compute_loss_and_gradient(model.weights, WINDOWS, LABELS)
    assert loss == approx(compute_loss(model.weights))
    for name in model.tensors:
        perturbation = replace(model, weights=np.zeros_like(gradient))
        perturbation.tensors[name][:] = np.random.default_rng(1).normal(
            0, 1e-8, perturbation.tensors[name].shape
        )
        central_difference = (
            compute_loss(model.weights + perturbation.weights)
            - compute_loss(model.weights - perturbation.weights)
        ) / 2
        assert gradient @ perturbation.weights == approx(
            central_difference, rel=1e-4
        ), name


@pytest.mark.parametrize("count", [1, 5])
def test_replica_gradient_gathers_windows_in_whole_batches(model, count):
    workspace = network.Workspace(np.stack([model.weights, model.weights / 2]), 3)
    windows = WINDOWS[: 2 * count].reshape(2, count, 10, 3)
    labels = LABELS[: 2 * count].reshape(2, count)
    _, (_, gradient) = workspace.errors_and_gradients(windows, labels)
    assert gradient == approx(
        compute_loss_and_gradient(model.weights / 2, windows[1], labels[1])[1],
        abs=1e-13,
    )
    (layers,) = workspace.layers.values()
    assert {
        factor.itemsize for layer in layers for factor in layer._gradient_factors
    } == {count * gradient.itemsize}


@pytest.mark.parametrize("count", [1, 4, 20])
def test_exp_is_computed_only_for_the_three_sigmoid_gates(model, monkeypatch, count):
    expected = [brute_force.network_output(model, window) for window in WINDOWS[:count]]
    input_sizes, original_exp = [], np.exp

    def exp_spy(values, out):
        input_sizes.append(values.size)
        return original_exp(values, out)

    monkeypatch.setattr(np, "exp", exp_spy)
    assert predict(model.weights, WINDOWS[:count]) == approx(expected, abs=1e-13)
    assert (
        sum(input_sizes) == count * 2 * model.window_length * 3 * network.HIDDEN_UNITS
    )


def test_store_retains_every_version_with_its_input_config(spark, folder, model):
    store = ModelStore(spark, f"{folder}/models")
    assert store.newest() is None
    with pytest.raises(LookupError):
        store.load()
    store.save(model, origin="first")
    store.save(init_model(5, ("close",)))
    latest_model = store.load()
    assert (
        latest_model.version,
        latest_model.window_length,
        latest_model.features,
    ) == (2, 5, ("close",))
    assert np.array_equal(store.load(1).weights, model.weights)
    assert store.newest(origin="first").version == 1


def test_partially_written_version_is_skipped_and_its_number_not_reused(
    spark, folder, model
):
    store = ModelStore(spark, folder)
    store.save(model)
    partial_df = spark.read.parquet(folder).where("tensor_name LIKE 'lstm1%'")
    partial_df.withColumn("model_version", col("model_version") + 1).write.mode(
        "append"
    ).parquet(folder)
    assert store.load().version == 1
    assert store.save(model).version == 3


# Each SQL expression deliberately corrupts one column of a saved model.
CORRUPTION_EXPRESSIONS = {
    "tensor_name": "replace(tensor_name, 'dense_bias', 'other')",
    "shape": "reverse(shape)",
    "weights": "transform(weights, weight -> double('NaN'))",
}


@pytest.mark.parametrize("column", CORRUPTION_EXPRESSIONS)
def test_load_rejects_corrupt_model_version(spark, folder, model, column):
    ModelStore(spark, f"{folder}/sound").save(model)
    spark.read.parquet(f"{folder}/sound").withColumn(
        column, expr(CORRUPTION_EXPRESSIONS[column])
    ).write.parquet(f"{folder}/damaged")
    with pytest.raises(InvalidModelError):
        ModelStore(spark, f"{folder}/damaged").load()


@pytest.fixture
def network_runs(monkeypatch):
    """Record the number of model replicas and windows in each training pass."""
    shapes = []
    original_method = network.Workspace.errors_and_gradients

    def record_batch_shape(workspace, windows, labels):
        shapes.append(labels.shape)
        return original_method(workspace, windows, labels)

    monkeypatch.setattr(network.Workspace, "errors_and_gradients", record_batch_shape)
    return shapes


SINGLE_CORE_SCRIPT = """
import sys, numpy
from tests.test_model import weights_after_two_waves
from tickflow.session import build_session
numpy.save(sys.argv[1], weights_after_two_waves(build_session(master="local[1]")))
"""
