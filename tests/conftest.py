from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from buildstock.session import RECOMMENDED_CONF


def data_root(sf: str = "sf0.001") -> str:
    """Folder of the tables at one scale; TEST_DATA_DIR holds sf0.001 .. sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="buildstock-test-ckpt-")
    builder = SparkSession.builder.master("local[*]").appName("buildstock-tests")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.01")
