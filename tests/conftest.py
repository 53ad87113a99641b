import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.session import build_session
from tallyhouse.sources.lake import Lake
from tests.awkward import generate_edge_case_tables, write_archive
from tests.samples import assert_scalable_plan

# Disable the deadline because examples run Spark jobs, and derandomize for reproducible runs.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    # Results must not depend on the session time zone, so test in one with daylight saving time.
    session.conf.set("spark.sql.session.timeZone", "America/Tijuana")
    return session


@pytest.fixture(scope="module")
def watched_plans():
    """Run ``assert_scalable_plan`` on every checkpoint and write, not just a job's final plan."""
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrameWriter.parquet

    def validate_and_checkpoint(df, *args):
        assert_scalable_plan(df)
        return original_checkpoint(df, *args)

    def validate_and_write(writer, path, **options):
        assert_scalable_plan(writer._df)
        return original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", validate_and_checkpoint)
        patch.setattr(DataFrameWriter, "parquet", validate_and_write)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "a lake"))


@pytest.fixture
def setting(spark):
    """Override a Spark config value for the duration of one test."""
    original_values = []

    def set_conf(key: str, value: str) -> None:
        original_values.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_values):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit(monkeypatch):
    """Lower a library size threshold so small inputs exercise the large-input code path."""
    return lambda name, value: monkeypatch.setattr(f"tallyhouse.{name}", value)


class Interrupted(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def interrupt(monkeypatch):
    """Return a context manager that fails Parquet writes to matching paths after one row."""
    original_write = DataFrameWriter.parquet

    @contextmanager
    def interrupt_writes(path_pattern: str):
        def failing_write(writer, path, **options):
            if not re.search(path_pattern, path):
                return original_write(writer, path, **options)
            original_write(writer._df.limit(1).write, path, **options)
            raise Interrupted(f"interrupted at {path}")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="interrupted at"
        ):
            patch.setattr(DataFrameWriter, "parquet", failing_write)
            yield

    return interrupt_writes
