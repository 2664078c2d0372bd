"""Base class and persistence for fitted pipeline stages."""

from typing import Any

import numpy as np
from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter

from twofold.models.arrays import load_arrays, save_arrays
from twofold.sources.files import Files

# ``PipelineModel.load`` reads the stage's class name from this file.
_METADATA_FILE = "metadata/part-00000"
_ARRAYS_FILE = "arrays.npz"


class FittedStage(Model, MLReadable, MLWritable):
    """A Spark ML model that stores its state in ``learned``, a dict of JSON values and NumPy arrays.

    It can be saved and loaded without running a Spark job, standalone or as part of a ``PipelineModel``.
    """

    def __init__(self, **learned: Any):
        super().__init__()
        self.learned = learned

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self._stage)
        state = self._stage.learned
        arrays = {
            name: value
            for name, value in state.items()
            if isinstance(value, np.ndarray)
        }
        json_values = {
            name: value for name, value in state.items() if name not in arrays
        }
        save_arrays(self.sparkSession, arrays, f"{path}/{_ARRAYS_FILE}")
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "values": json_values,
        }
        Files(self.sparkSession).write_json(f"{path}/{_METADATA_FILE}", metadata)


class _StageReader(MLReader):
    def __init__(self, kind: type[FittedStage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> FittedStage:
        json_values = Files(self.sparkSession).read_json(f"{path}/{_METADATA_FILE}")[
            "values"
        ]
        return self._kind(
            **json_values, **load_arrays(self.sparkSession, f"{path}/{_ARRAYS_FILE}")
        )
