"""Shared fixtures for the Spark session and the test data directories."""

import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from tablewright.operators.skew import SLICE_ROWS_SETTING
from tablewright.session import build_session
from tablewright.storage.database import Database
from tablewright.storage.store import TableStore
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import settings

hypothesis_settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tablewright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Simulate large tables by lowering the skew threshold and disabling auto-broadcast joins."""
    with settings(
        spark, {SLICE_ROWS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_layout(request):
    """Run a test both with and without slicing of skewed groups."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, f"db_{uuid.uuid4().hex}", tmp_path / "it's kept")


@pytest.fixture
def save_scripts(tmp_path):
    """Provide a function that writes each script to `<name>.sql` and returns the directory."""

    def save(**scripts: str) -> str:
        scripts_dir = tmp_path / "scripts"
        scripts_dir.mkdir(exist_ok=True)
        for name, text in scripts.items():
            (scripts_dir / f"{name}.sql").write_text(text, "utf-8")
        return str(scripts_dir)

    return save


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
