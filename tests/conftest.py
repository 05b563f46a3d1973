"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from specimill.queries.workspace import Workspace
from specimill.session import local_session_builder
from specimill.sources.quarantine import Quarantine
from tests.brute_force.basics import Tables
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local, non-UTC SparkSession. Results must not depend on the session time zone."""
    session = (
        local_session_builder(cores=8)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def scattered_spark(spark):
    """A session that disables auto-broadcast joins and partition coalescing to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    return session


@pytest.fixture(scope="session")
def data_root():
    """The root directory of the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small edge-case tables, available as rows and as files under ``folder``."""
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def work(spark, odd):
    """A workspace over the edge-case tables, with its own writable store and index."""
    return Workspace(spark, odd.folder)


@pytest.fixture
def strict(tmp_path):
    """A strict quarantine that does not tolerate any invalid rows."""
    return Quarantine(str(tmp_path / "strict"), strict=True)
