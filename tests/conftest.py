import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firmweave import sizing
from tests.tables import write_tables

# Thresholds low enough that a few rows trigger the query plans for large and skewed data.
LARGE_DATA_SETTINGS = {
    sizing.SMALL_INPUT_BYTES.setting: 0,
    sizing.HOT_KEY_ROWS.setting: 2,
    sizing.BLOOM_FILTER_RATIO.setting: 0,
    sizing.BLOOM_FILTER_WORDS.setting: 3,
    sizing.LARGE_BLOCK_ROWS.setting: 2,
    sizing.FINAL_PASS_EDGES.setting: 0,
    sizing.INLINE_WORDS.setting: 0,
}


def new_session(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    """Create an isolated session so that its settings do not affect other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Planning and code generation dominate runtime on tiny inputs, so share that work across sessions.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session that treats all inputs as large and every repeated key as a hot key."""
    return new_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(
    params=["spark", "large_spark"], ids=["small-data plan", "large-data plan"]
)
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-data and large-data query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a function that appends rows to per-test tables as new files and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", **rows_by_table)
