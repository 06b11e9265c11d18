import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tickloom import build_session
from tickloom.sources.datasets import SCHEMAS
from tickloom.sources.files import SHARED_FOLDER_SETTING, Location

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.log.level": "OFF",
    # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # Without Hadoop's native library, each checksum file and each rename spawns a subprocess.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SPARK_CONF)
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def root(spark, tmp_path) -> Location:
    """Return an empty output directory."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def metered(spark):
    """Return a function that instruments a DataFrame with an accumulator counting evaluated rows."""

    def with_row_counter(df):
        counter = spark.sparkContext.accumulator(0)
        count_row = F.udf(
            lambda: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.where(count_row()), counter

    return with_row_counter


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
    )
