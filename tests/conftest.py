"""Shared Spark session and dataset fixtures."""

import os
from functools import cache

import pytest

from kithrank.operators.skew import HOT_KEY_SETTING
from kithrank.session import build_session, temporary_settings
from tests.support import datasets


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="what to compare the queries on: folders in TEST_DATA_DIR, or the built 'awkward' and 'empty' sets",
    )


def pytest_generate_tests(metafunc):
    if "dataset_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset_name", metafunc.config.getoption("datasets").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    @cache
    def resolve_dataset_dir(name: str) -> str:
        kind, _, seed = name.partition(":")
        if kind not in datasets.DATASET_BUILDERS:
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                    pytrace=False,
                )
            return os.path.join(os.environ["TEST_DATA_DIR"], name)
        return datasets.write(
            datasets.DATASET_BUILDERS[kind](int(seed or 0)),
            tmp_path_factory.mktemp(kind),
        )

    return resolve_dataset_dir


@pytest.fixture
def data_dir(spark, folder_of, dataset_name):
    """Yield a selected dataset's directory. For ``awkward``, popular accounts are treated as hot keys."""
    with temporary_settings(
        spark, {HOT_KEY_SETTING: 60} if dataset_name.startswith("awkward") else {}
    ):
        yield folder_of(dataset_name)
