import os

import pytest

from tickflow.model.network import init_model
from tickflow.model.store import ModelStore
from tickflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickflow tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def model():
    return init_model(seed=7)


@pytest.fixture
def models(spark, folder, model):
    """Return a model store with ``model`` saved as version 1."""
    store = ModelStore(spark, f"{folder}/model")
    store.save(model)
    return store
