import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from callblotter.session import build_session
from callblotter.sources.versioned import VersionedTable
from tests.odd_data import write_edge_case_data
from tests.samples import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with a half-hour offset and DST, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a realistic dataset of about 20,000 calls."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data set sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset with nulls, duplicates, ties and malformed strings."""
    edge_case_folder = DataFolder(tmp_path_factory.mktemp("odd"))
    write_edge_case_data(edge_case_folder)
    return edge_case_folder.path


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Return the path to a dataset whose tables are empty."""
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> DataFolder:
    """Return an empty data folder for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a context manager that injects and expects a crash right after a write to the named table."""

    @contextmanager
    def inject_crash(table_name: str):
        def wrap_write(write_method):
            def write_and_crash(table: VersionedTable, *args, **kwargs) -> None:
                write_method(table, *args, **kwargs)
                if table.path.endswith(f"/{table_name}"):
                    raise RuntimeError("simulated crash")

            return write_and_crash

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(VersionedTable, "add", wrap_write(VersionedTable.add))
            patch.setattr(VersionedTable, "replace", wrap_write(VersionedTable.replace))
            yield

    return inject_crash


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
