"""Shared fixtures for the Spark session, test databases and job runs."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from hireloom.catalog import Job, writes_output
from hireloom.session import build_session
from tests import office
from tests.messy import MessyDatabase
from tests.support import Run, write_database


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a local session that rejects implicit cross joins.

    Its time zone has a half-hour offset and DST, to expose jobs that depend on the session zone.
    """
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample database with realistic data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write a small database with many ties, nulls, duplicates and dangling references."""
    return write_database(
        tmp_path_factory.mktemp("messy"), **MessyDatabase(seed=1).tables()
    )


@pytest.fixture(scope="session")
def on_office(spark, tmp_path_factory):
    """Return a function that runs a read-only job on the small, hand-checkable office database."""
    folder = write_database(tmp_path_factory.mktemp("office"), **office.TABLES)
    return lambda job, **parameters: job(spark, folder, **parameters)


@pytest.fixture(params=["messy", "sample"])
def database(request) -> str:
    """Parametrize a test over the messy and sample databases."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run(spark, tmp_path_factory):
    """Return a function that runs a job with a fresh target, caching identical runs across tests."""

    @cache
    def run_job(job: Job, source: str, **parameters) -> Run:
        if not writes_output(job):
            return Run(job(spark, source, **parameters), source, None)
        target = str(tmp_path_factory.mktemp(job.__name__))
        return Run(job(spark, source, target, **parameters), source, target)

    return run_job


@pytest.fixture
def build(tmp_path_factory):
    """Return a function that writes a database from rows keyed by table name."""
    return lambda **tables: write_database(tmp_path_factory.mktemp("built"), **tables)
