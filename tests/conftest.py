"""Shared fixtures: one local Spark session for the whole run, and the
folder of test tables from TEST_DATA_DIR."""

from __future__ import annotations

import os

import pytest

from tiffin.session import local_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, app="tiffin-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
