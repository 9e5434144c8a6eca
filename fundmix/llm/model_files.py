"""Save and load trained models, so every batch of a corpus is scored with the same ones.

Each model is stored as a folder. Its metadata file is written last, so a partially saved model cannot be loaded.
"""

import io
import json

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from fundmix.llm.languages import LanguageModel
from fundmix.llm.lstm import BiLstm
from fundmix.llm.toxicity import ToxicityModel
from fundmix.storage.filesystem import Folder

Model = BiLstm | LanguageModel | ToxicityModel

_DESCRIPTION, _ARRAYS = "model.json", "arrays.npz"
_MODEL_CLASSES = {
    "block_labeller": BiLstm,
    "languages": LanguageModel,
    "toxicity": ToxicityModel,
}
_SPARK_MODEL_CLASSES = {
    "trees": GBTClassificationModel,
    "calibration": IsotonicRegressionModel,
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a block labeller, language model or toxicity model to a folder, which must be new or empty."""
    folder = Folder(spark, path)
    arrays = {}
    json_fields = {}
    if folder.children():
        raise FileExistsError(folder.uri)
    kind = {model_class: name for name, model_class in _MODEL_CLASSES.items()}[
        type(model)
    ]
    for name, value in vars(model).items():
        if isinstance(value, np.ndarray):
            arrays[name] = value
        elif name not in _SPARK_MODEL_CLASSES:
            json_fields[name] = value
        elif value is not None:
            value.save((folder / name).uri)
    np.savez_compressed(buffer := io.BytesIO(), **arrays)
    folder.create_bytes(_ARRAYS, buffer.getvalue())
    folder.create_text(_DESCRIPTION, json.dumps({"kind": kind, "values": json_fields}))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`. Does not use pickle."""
    folder = Folder(spark, path)
    entries = folder.children()
    if _DESCRIPTION not in entries:
        raise FileNotFoundError(f"{folder.uri} holds no finished model")
    metadata = json.loads(folder.read_text(_DESCRIPTION))
    arrays = np.load(io.BytesIO(folder.read_bytes(_ARRAYS)))
    spark_models = {
        name: model_class.load((folder / name).uri)
        for name, model_class in _SPARK_MODEL_CLASSES.items()
        if name in entries
    }
    return _MODEL_CLASSES[metadata["kind"]](
        **metadata["values"], **arrays, **spark_models
    )
