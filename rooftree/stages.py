"""Base classes that make plain dataclasses usable as `pyspark.ml` stages.

Every trainable stage is a `DataclassEstimator` that returns a `Fitted`. Both work inside
a `Pipeline`, and a `Fitted` can be saved: its DataFrames as Parquet, the rest as JSON.
"""

from __future__ import annotations

import base64
import dataclasses
import importlib
import io
import itertools
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

_LOADABLE_PACKAGES = ("rooftree.", "pyspark.ml.")


class DataclassEstimator(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Fitted(Model, MLWritable, MLReadable):
    """A model that stores all of its state in dataclass fields."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _DataclassWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DataclassReader()


class _DataclassWriter(MLWriter):
    def __init__(self, model: Fitted) -> None:
        super().__init__()
        self._model = model
        self._parts = (f"parts/{index}" for index in itertools.count())

    def saveImpl(self, path: str) -> None:
        # Write the metadata last, so that its absence indicates an incomplete save.
        state = self._encode(self._model, path)
        DefaultParamsWriter.saveMetadata(
            self._model, path, self.sparkSession, {"state": state}
        )

    def _encode(self, value: Any, path: str) -> Any:
        class_name = f"{type(value).__module__}.{type(value).__name__}"
        if dataclasses.is_dataclass(value):
            names = [field.name for field in dataclasses.fields(value)]
            fields = {name: self._encode(getattr(value, name), path) for name in names}
            return {"class": class_name, "fields": fields}
        if isinstance(value, DataFrame):
            part = next(self._parts)
            value.write.parquet(f"{path}/{part}")
            return {"table": part, "schema": value.schema.toDDL()}
        if isinstance(value, MLWritable):
            part = next(self._parts)
            value.save(f"{path}/{part}")
            return {"class": class_name, "model": part}
        if isinstance(value, np.ndarray):
            buffer = io.BytesIO()
            np.save(buffer, value, allow_pickle=False)
            return {"npy": base64.b64encode(buffer.getvalue()).decode()}
        if isinstance(value, (list, tuple)):
            return [self._encode(item, path) for item in value]
        return value


class _DataclassReader(MLReader):
    def load(self, path: str) -> Fitted:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return self._decode(metadata["state"], path)

    def _decode(self, state: Any, path: str) -> Any:
        match state:
            case {"class": class_name, "fields": fields}:
                values = {
                    name: self._decode(field, path) for name, field in fields.items()
                }
                return _import_class(class_name)(**values)
            case {"table": part, "schema": schema}:
                return self.sparkSession.read.schema(schema).parquet(f"{path}/{part}")
            case {"class": class_name, "model": part}:
                return _import_class(class_name).load(f"{path}/{part}")
            case {"npy": encoded}:
                return np.load(io.BytesIO(base64.b64decode(encoded)))
            case list():
                return [self._decode(item, path) for item in state]
        return state


def _import_class(qualified_name: str) -> type:
    if not qualified_name.startswith(_LOADABLE_PACKAGES):
        raise ValueError(f"a saved model may not refer to {qualified_name}")
    module_name, _, class_name = qualified_name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)
