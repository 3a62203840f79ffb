"""Versioned model storage in a Parquet table with one row per version and tensor."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickflow import filesystem
from tickflow.model.network import Model, tensor_shapes
from tickflow.schemas import FEATURES, MODEL_WEIGHTS_SCHEMA, WINDOW_LENGTH
from tickflow.session import create_local_dataframe

# The extra columns record a version's input specification and provenance. Tables without them use the default input.
SCHEMA = (
    f"{MODEL_WEIGHTS_SCHEMA}, window_length int, features array<string>, origin string"
)
TENSOR_NAMES = frozenset(tensor_shapes(len(FEATURES)))


class InvalidModelError(ValueError):
    """Raised when a saved version does not hold valid weights for the network."""


def assemble_model(rows: list[Row]) -> Model:
    """Build a model from one version's rows, validating tensor names, shapes and values."""
    first_row = rows[0]
    features = tuple(first_row.features or FEATURES)
    shapes = tensor_shapes(len(features))
    if sorted(row.tensor_name for row in rows) != sorted(shapes):
        raise InvalidModelError(
            f"version {first_row.model_version} must hold exactly the tensors {', '.join(shapes)}"
        )
    for row in rows:
        shape = shapes[row.tensor_name]
        if tuple(row.shape) != shape or len(row.weights) != math.prod(shape):
            raise InvalidModelError(
                f"{row.tensor_name} of version {row.model_version} must have shape {shape}"
            )
    tensors = {row.tensor_name: np.array(row.weights, dtype=float) for row in rows}
    weights = np.concatenate([tensors[name] for name in shapes])
    if not np.isfinite(weights).all():
        raise InvalidModelError(
            f"version {first_row.model_version} has weights that are not finite"
        )
    return Model(
        weights,
        first_row.window_length or WINDOW_LENGTH,
        features,
        first_row.model_version,
    )


@dataclass(frozen=True)
class ModelStore:
    """An append-only store of model versions at ``path``. Assumes a single writer."""

    spark: SparkSession
    path: str

    def _rows(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def newest(
        self, below: int | None = None, origin: str | None = None
    ) -> Model | None:
        """Return the latest complete version or None, optionally filtered by ``below`` (exclusive) and ``origin``.

        A version with missing tensors is a partial write and is skipped. Invalid names or shapes raise an error.
        """
        rows = (
            self._rows()
            if origin is None
            else self._rows().where(col("origin") == origin)
        )
        version = col("model_version")
        while True:
            candidates = rows if below is None else rows.where(version < below)
            latest_rows = candidates.orderBy(version.desc()).take(len(TENSOR_NAMES) + 1)
            if not latest_rows:
                return None
            below = latest_rows[0].model_version
            tensor_rows = [row for row in latest_rows if row.model_version == below]
            if not {row.tensor_name for row in tensor_rows} < TENSOR_NAMES:
                return assemble_model(tensor_rows)

    def load(self, version: int | None = None) -> Model:
        """Load the given version, or the latest by default."""
        model = self.newest(None if version is None else version + 1)
        if model is None or version not in (None, model.version):
            raise LookupError(
                f"{self.path} holds no {'model' if version is None else f'version {version}'}"
            )
        return model

    def versions(self) -> Iterator[Model]:
        """Lazily yield every complete version, newest first."""
        model = self.newest()
        while model is not None:
            yield model
            model = self.newest(below=model.version)

    def save(self, model: Model, origin: str | None = None) -> Model:
        """Save ``model`` as the latest version, numbered above both its own version and every stored one."""
        max_version = self._rows().agg(F.max("model_version")).first()[0]
        saved = replace(model, version=max(max_version or 0, model.version or 0) + 1)
        metadata = (saved.window_length, saved.features, origin)
        rows = [
            (saved.version, name, tensor.shape, tensor.ravel(), *metadata)
            for name, tensor in saved.tensors.items()
        ]
        # A single task writes a single file, which makes the write atomic.
        create_local_dataframe(self.spark, rows, SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        return saved
