"""Shared fixtures: the Spark session, test exports and an embedded database."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from landfall.runtime import create_report_df, session_settings
from landfall.session import build_session
from landfall.sinks.lake import Lake
from landfall.sources.jdbc import Connection, JdbcDatabase
from tests.awkward import EdgeCaseExport, write_empty_export
from tests.support import ADVERSARIAL_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("landfall-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture
def hostile(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, ADVERSARIAL_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample exports",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    return EdgeCaseExport(seed=1).write(
        tmp_path_factory.mktemp("awkward"), like=Path(sample_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    return write_empty_export(tmp_path_factory.mktemp("empty"), like=Path(sample_dir))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run the test on the sample export, then on the edge-case export with adversarial session settings."""
    if request.param == "awkward":
        request.getfixturevalue("hostile")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[Sequence[tuple], str], DataFrame]:
    return lambda rows, schema: create_report_df(spark, rows, schema)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


class EmbeddedDatabase:
    """An in-memory Derby database inside the session's JVM, with an empty schema ``shop_db``."""

    schema = "shop_db"

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        self._connection = spark._jvm.java.sql.DriverManager.getConnection(
            f"{self.url};create=true"
        )
        self.execute(f'CREATE SCHEMA "{self.schema}"', f'SET SCHEMA "{self.schema}"')

    def execute(self, *statements: str) -> None:
        for statement in statements:
            self._connection.createStatement().execute(statement)

    def open(self, **settings) -> JdbcDatabase:
        return JdbcDatabase(self._spark, Connection(self.url, self.schema), **settings)

    def close(self) -> None:
        self._connection.close()


@pytest.fixture
def derby(spark: SparkSession) -> Iterator[EmbeddedDatabase]:
    database = EmbeddedDatabase(spark)
    yield database
    database.close()
