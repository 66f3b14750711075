"""Staging and file system utilities for the cluster's shared checkpoint directory.

Intermediate results that a job reads more than once are written there so that they survive executor loss.
"""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from firmweave.errors import SetupError
from firmweave.sizing import is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A table is complete once this file exists in its directory. Some clusters are configured not to write it.
COMPLETION_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LIBRARY_ARCHIVE = "firmweave-library.zip"
_ship_library_lock = threading.Lock()
# Directories created inside the innermost ``temporary_tables`` block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise SetupError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmweave-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/firmweave-{app_id}/{label}-{uuid.uuid4().hex}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system that Spark can read."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def first_line(spark: SparkSession, file: str) -> str | None:
    """Read the first non-blank line of a possibly compressed text file without running a Spark job."""
    fs, path = _get_fs_and_path(spark, file)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    raw_stream = fs.open(path)
    codec = codec_factory.getCodec(path)
    stream = codec.createInputStream(raw_stream) if codec else raw_stream
    with closing(
        spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
    ) as reader:
        return next(
            (line for line in iter(reader.readLine, None) if line.strip()), None
        )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark resolves it to."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def exists_within(spark: SparkSession, location: str, directory: str) -> bool:
    """Return whether any existing path matching ``location`` is ``directory`` itself or is nested under it."""
    prefix = qualify_path(spark, directory)
    return any(
        f"{path}/".startswith(f"{prefix}/") for path in glob_paths(spark, location)
    )


def store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back.

    Args:
        partition_by: Column to partition the table by. It becomes the last column when read back.
    """
    rows.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_all(dfs_by_path: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Write the DataFrames to their paths concurrently and read them back."""
    spark = next(iter(dfs_by_path.values())).sparkSession
    return run_concurrently(
        spark, (partial(store, df, path) for path, df in dfs_by_path.items())
    )


def read_or_compute(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Read the Parquet table at ``path``, computing and writing it first unless an earlier run completed it."""
    if glob_paths(spark, f"{path}/{COMPLETION_MARKER}"):
        return spark.read.parquet(path)
    with temporary_tables(spark):
        return store(compute(), path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage while retaining column pruning and size statistics.

    The staging directory is deleted when the enclosing ``temporary_tables`` block or the application exits.
    """
    return stage_with_cleanup(rows.sparkSession, lambda: rows, label)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``compute``, then immediately delete any intermediate tables it staged."""
    staging_dir = new_temp_path(spark, label)
    with temporary_tables(spark):
        staged_df = store(compute(), staging_dir)
    _register_for_cleanup(spark, staging_dir)
    return staged_df


def stage_unless_small(rows: DataFrame, label: str) -> DataFrame:
    """Stage a DataFrame for reuse, unless it is small enough that recomputing it is cheaper than writing it."""
    return rows if is_small(rows) else stage(rows, label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Like ``stage``, but preserves partitioning and row order within partitions."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    result_df = rows.checkpoint()
    _register_for_cleanup(
        rows.sparkSession,
        result_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return result_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that they do not accumulate during long runs."""
    temp_dirs: list[str] = []
    token = _temporary_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for temp_dir in temp_dirs:
            delete_folder(spark, temp_dir)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action inside the block.

    Shuffle files otherwise remain until the driver runs garbage collection, even though a job that stages every
    step never reads them again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def delete_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, path = _get_fs_and_path(spark, directory)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        # If the package is not a directory, it was loaded from an archive submitted with the application.
        if not package_dir.is_dir() or any(
            name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        fs, path = _get_fs_and_path(
            spark, f"{new_temp_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
        )
        stream = fs.create(path)
        stream.write(buffer.getvalue())
        stream.close()
        fs.deleteOnExit(path.getParent())
        spark.sparkContext.addPyFile(fs.makeQualified(path).toString())


def _register_for_cleanup(spark: SparkSession, directory: str) -> None:
    fs, path = _get_fs_and_path(spark, directory)
    fs.deleteOnExit(path)
    _temporary_folders.get([]).append(directory)


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
