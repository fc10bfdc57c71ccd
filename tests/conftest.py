"""Shared pytest fixtures."""

from contextlib import contextmanager
from itertools import count

import pytest

from hearthmap.session import build_session
from hearthmap.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.support import SimulatedCrash, sample_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a fractional-hour UTC offset. Results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that groups are split across tasks, as they are at scale."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def data_dirs(awkward_dir, tmp_path_factory):
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir("sf0.01"), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return data_dirs[request.param]


@pytest.fixture
def stop_after(monkeypatch):
    """Return a context manager that simulates a crash immediately after a given number of commits."""
    original_commit = Table._commit

    @contextmanager
    def crash_after(num_commits):
        commit_counter = count(1)

        def commit_then_crash(*args):
            result = original_commit(*args)
            if next(commit_counter) == num_commits:
                raise SimulatedCrash
            return result

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_then_crash)
            yield

    return crash_after
