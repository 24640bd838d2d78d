"""Shared fixtures for the Spark session and test feeds."""

import os
from pathlib import Path

import pytest

from quickhook.session import LOCAL_JVM_OPTIONS, build_session
from quickhook.sources.feeds import Feeds
from tests import processes
from tests.league import write_league
from tests.support import LARGE_DATA_SETTINGS, DuckDbFeeds, settings

# Use only the C1 JIT compiler: queries over a few thousand rows finish before C2 can optimise their code.
C1_ONLY_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_configure(config):
    config.pluginmanager.register(processes.ParallelRunPlugin(config))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC, to catch results that depend on the time zone."""
    session = build_session(
        local_cores=8,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} {C1_ONLY_JVM_OPTIONS}",
            "spark.driver.memory": "5g",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def league(spark, tmp_path_factory):
    """Feeds for a small synthetic league with frequent data quality issues of every kind."""
    return Feeds(spark, write_league(tmp_path_factory.mktemp("league")))


@pytest.fixture(scope="session")
def league_sql(league):
    return DuckDbFeeds(league.folder)


@pytest.fixture(scope="session")
def sample(spark):
    """Five seasons of sample feeds."""
    return Feeds(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def sample_sql(sample):
    return DuckDbFeeds(sample.folder)
