"""File and table I/O on the cluster's shared storage, using the Hadoop FileSystem API."""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 4


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Transferring one joined string over Py4J is much faster than fetching thousands of JVM objects.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the names, sizes and modification times of all files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    file_metadata = []
    while files.hasNext():
        status = files.next()
        file_metadata.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a config file or a report."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a report written by ``write_json``."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, report: Any) -> None:
    """Write a fixed-size report as a single JSON file."""
    write_text(spark, path, json.dumps(report, indent=2, ensure_ascii=False) + "\n")


def reserve_output_path(spark: SparkSession, path: str) -> None:
    """Reserve a job's output path by writing a hidden marker file next to it.

    A rerun can overwrite its own output. Existing data without a marker, such as an input table passed by mistake,
    raises ``FileExistsError``.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    marker_path = (
        f"{hadoop_path.getParent().toString()}/.{hadoop_path.getName()}.riskweave"
    )
    if not exists(spark, marker_path):
        if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{path} was not written by this library and will not be replaced"
            )
        write_text(spark, marker_path, "")


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task write to several output partitions concurrently, unless the session already sets a limit.

    By default, a task buffers and sorts all its rows so that it can write one partition at a time.
    """
    if spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(_CONCURRENT_WRITERS_KEY, _MAX_CONCURRENT_WRITERS)


def export(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write a DataFrame in parallel to a directory of files, overwriting the output of any previous run."""
    reserve_output_path(df.sparkSession, path)
    if partition_by:
        _enable_concurrent_writers(df.sparkSession)
    df.write.save(
        path,
        format=file_format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        **options,
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and return a DataFrame that reads it back."""
    export(df, path, "parquet", partition_by, partitionOverwriteMode="static")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new scratch directory, deleted when the enclosing ``scratch_scope`` or else the application exits."""
    scope_dir = _scoped_scratch_dir.get()
    if scope_dir is not None:
        return f"{scope_dir}/{uuid.uuid4().hex}"
    scratch_dir = new_shared_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the block on exit, so long-running streams do not accumulate them."""
    scope_dir = new_shared_path(spark, "scratch")
    token = _scoped_scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        fs, hadoop_path = _get_fs_and_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared directory and reading it back.

    The result survives executor loss and has accurate size statistics, so Spark broadcasts it in a join only when it
    is small and can otherwise split the join's skewed partitions.
    """
    path = f"{new_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
