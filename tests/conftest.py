"""Shared fixtures: the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from cardlens.operators import skew
from cardlens.session import build_session, using_settings
from cardlens.sources import keyed_state
from cardlens.sources.folders import VersionedOutput
from tests.awkward_tables import write_edge_case_tables
from tests.builders import csv_line


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a DST time zone; results must not depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def pretending_tables_are_huge(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-table code paths: slicing, bucketing and salted joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 3)
        patch.setattr(keyed_state, "ROWS_PER_BUCKET", 20)
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with pretending_tables_are_huge(spark):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the default and the large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """Return the path to the supplied sample dataset of about 12,000 payments."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables with many nulls, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> VersionedOutput:
    return VersionedOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def exports(tmp_path: Path) -> Path:
    """Create a landing directory with a 51-payment CSV (high-value frauds) and a malformed CSV."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    records = [csv_line(idx=n, amt=900 + n, is_fraud=True) for n in range(10)]
    records += [csv_line(idx=n, amt=n) for n in range(10, 50)] + [csv_line(gender="U")]
    (landing_dir / "good.csv").write_text("\n".join(["header", *records]))
    (landing_dir / "bad.csv").write_text("header\nnot a record")
    return landing_dir
