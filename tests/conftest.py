"""Shared fixtures for the Spark session and test data folders."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from deckspark.schemas import TABLE_SCHEMAS
from deckspark.session import build_session
from deckspark.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Each example is a full table and triggers a Spark job, so run only a few and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
            ),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory):
    """Return paths to the provided datasets by scale, plus generated edge-case and empty ones."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{
            scale: str(data_dir / scale)
            for scale in ("sf0.001", "sf0.01", "sf0.1", "odd")
        },
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
        ),
    }


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a context manager that fails the nth table write after writing but before commit."""

    @contextmanager
    def inject_write_failure(nth: int):
        original_write = Table._write
        write_counter = itertools.count(1)

        def failing_write(table, df, version, *layout):
            original_write(table, df, version, *layout)
            if next(write_counter) == nth:
                for marker in Path(table.path).glob(f"v{version:08d}-*/_SUCCESS"):
                    marker.unlink()
                raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Table, "_write", failing_write)
            yield

    return inject_write_failure


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
