import os
from dataclasses import replace
from types import SimpleNamespace

import pytest

from rooftree.learning.boosting import BoostedTrees
from rooftree.session import build_session
from tests import handmade


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that uses all cores and retries a failed task once."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the session config for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def brief_boosting(monkeypatch):
    """Train every booster with few trees and a high learning rate, unless `FULL_BOOSTING` is set.

    Each level of each tree is a Spark job, so the production hyperparameters take over an hour in
    total. A test that needs a closer fit can increase the fixture's `max_trees`.
    """
    overrides = SimpleNamespace(max_trees=8)
    fit_folds = BoostedTrees.fit_folds

    def fast_fit_folds(estimator, data):
        rate = 0.35 + estimator.learning_rate / 4
        return fit_folds(
            replace(estimator, learning_rate=rate, max_trees=overrides.max_trees), data
        )

    if not os.environ.get("FULL_BOOSTING"):
        monkeypatch.setattr(BoostedTrees, "fit_folds", fast_fit_folds)
    return overrides


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return handmade.write_tables(
        tmp_path_factory.mktemp("awkward"), handmade.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def constant_dir(tmp_path_factory):
    return handmade.write_tables(
        tmp_path_factory.mktemp("constant"), handmade.CONSTANT_VALUE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return handmade.write_tables(tmp_path_factory.mktemp("empty"), {})
