"""Shared fixtures: one local Spark session and the folders of the input tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import os

import pytest

from cinecrawl.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables", 2)
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cinecrawl-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest table folder."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    """The ten-times larger table folder."""
    return os.path.join(_data_root(), "sf0.01")
