"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os

import pytest

from tests import tables
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.joins import BROADCAST_LIMIT_SETTING
from threadpulse.operators.scoring import LexiconScorer
from threadpulse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(configure):
    """Treat every table as too large to broadcast or inline into a query."""
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample tables, which holds several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir):
    """Return a directory of the sample tables with edge-case and skewed rows added."""
    return tables.write(
        tmp_path_factory.mktemp("odd"), tables.make_edge_case_rows(), base=sample_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def scorer(spark):
    return LexiconScorer(tables.create_df(spark, "lexicon", tables.LEXICON))


@pytest.fixture(scope="session")
def stop_words(spark):
    return WordList(
        tables.create_df(spark, "stop_words", [{"word": "the"}, {"word": "a"}]), "word"
    )


@pytest.fixture
def topic_file(tmp_path):
    path = tmp_path / "topics.txt"
    path.write_bytes(b" News \r\n\n\tsport\nnews")
    return str(path)
