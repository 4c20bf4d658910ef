import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from skyledger.folders import HadoopPath
from skyledger.plans import discover_plans
from skyledger.session import build_session, overriding_settings
from tests.feed import generate_edge_case_tables, collect_sorted_rows, write_tables
from tests.rig import StreamingHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def hostile_dir(hostile, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hostile"), **hostile)


@pytest.fixture
def as_if_large(spark, hostile_dir):
    """Yield a function that simulates a large table by lowering the bytes per task.

    The table then needs more tasks than there are cores. The function returns the minimum task count.
    """

    def reduce_task_bytes(
        table: str, data_dir: str = hostile_dir, weight: float = 1
    ) -> int:
        min_tasks = spark.sparkContext.defaultParallelism + 13
        bytes_per_task = int(
            Path(data_dir, f"{table}.parquet").stat().st_size * weight / min_tasks
        )
        stack.enter_context(
            overriding_settings(
                spark, {"spark.skyledger.task.bytes": str(bytes_per_task)}
            )
        )
        return min_tasks

    with ExitStack() as stack:
        yield reduce_task_bytes


@pytest.fixture(scope="session")
def derby_url(spark, tmp_path_factory) -> str:
    """Return the JDBC URL of an embedded Derby database that runs in the Spark JVM."""
    folder = tmp_path_factory.mktemp("derby")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    return f"jdbc:derby:{folder}/database;create=true"


@pytest.fixture
def rig(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


@pytest.fixture
def listed(monkeypatch) -> list[str]:
    """Record every path returned by the library's directory listings."""
    recorded_paths = []
    original_paths_of = HadoopPath._paths_of

    def record_paths(folder, statuses):
        paths = original_paths_of(folder, statuses)
        recorded_paths.extend(paths)
        return paths

    monkeypatch.setattr(HadoopPath, "_paths_of", record_paths)
    return recorded_paths


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a plan on the given tables and collects the selected columns as sorted rows."""

    def run_plan(name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            discover_plans()[name](spark, write_tables(tmp_path, **tables)),
            *columns.split(),
        )

    return run_plan
