"""Round-trip tests for saving and loading models."""

import numpy as np
import pytest

from fundmix.llm.languages import LanguageModel
from fundmix.llm.lstm import BiLstm
from fundmix.llm.model_files import load_model, save_model
from fundmix.llm.toxicity import ToxicityModel

RNG = np.random.default_rng(1)
MODELS = [
    BiLstm.untrained(3, 2, RNG),
    LanguageModel(["de", "en"], RNG.random((2, 8))),
    ToxicityModel([], 1.0),
]


@pytest.mark.parametrize("model", MODELS)
def test_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, model):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    save_model(spark, model, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert type(loaded) is type(model)
    np.testing.assert_equal(vars(loaded), vars(model))
