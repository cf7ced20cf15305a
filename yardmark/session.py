"""Spark session setup and helpers for checkpointing, configuration and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Consumers run for weeks and checkpoint every batch, so Spark must clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the data is small, so the fixed costs of codegen and file creation dominate.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"
    ),
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Directories created by ``materialize`` in this process. It never deletes any others.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_JOB_INTERMEDIATES: ContextVar[list[DataFrame]] = ContextVar("job_steps")

# Number of active ``small_splits`` contexts per session. They can overlap because loads run concurrently.
_SPLIT_SIZE_REF_COUNTS: WeakKeyDictionary[SparkSession, int] = WeakKeyDictionary()
_SPLIT_SIZE_LOCK = threading.Lock()
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    local_conf = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("yardmark").config(
        map={**DEFAULT_SETTINGS, **local_conf, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="yardmark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_summary(
    df: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint ``df`` and compute SQL aggregates over all its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(F.expr(f"{sql} AS _{i}") for i, sql in enumerate(agg_exprs))
        )
    )
    metrics = observation.get
    return checkpointed_df, [metrics[f"_{i}"] for i in range(len(agg_exprs))]


def materialize(df: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Iterative jobs use this instead of ``checkpoint``, which inherits the size estimate of the plan it truncates.
    That estimate is unusable after a few self-joins, whereas a written table reports its actual size.
    The files behind ``superseding`` are deleted afterwards, but only if it is an earlier result of this function.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    _JOB_INTERMEDIATES.get([]).append(materialized_df)
    if superseding is not None:
        _delete_materialized(superseding)
    return materialized_df


def materialize_job(
    job: Callable[[], DataFrame], superseding: DataFrame | None = None
) -> DataFrame:
    """Materialize the result of ``job``, then delete the intermediates it materialized on this thread."""
    intermediate_dfs: list[DataFrame] = []
    token = _JOB_INTERMEDIATES.set(intermediate_dfs)
    try:
        result_df = job()
    finally:
        _JOB_INTERMEDIATES.reset(token)
    materialized_df = materialize(result_df, superseding)
    for intermediate_df in intermediate_dfs:
        _delete_materialized(intermediate_df)
    return materialized_df


def _delete_materialized(df: DataFrame) -> None:
    if df in _MATERIALIZED_PATHS:
        spark = df.sparkSession
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            _MATERIALIZED_PATHS.pop(df)
        )
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Allow 64 concurrent output file writers per task, unless the session already sets a limit.

    Without this, each task sorts all its rows by partition and spills when they exceed its memory. The setting is
    never reverted: Spark reads it at both planning and execution, so unsetting it could fail another thread's write.
    """
    if spark.conf.get(_MAX_WRITERS_SETTING, None) is None:
        spark.conf.set(_MAX_WRITERS_SETTING, "64")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use 16 MiB input splits, unless the session already sets a split size.

    Rows are many times larger in memory than in Parquet, so sorting a default-sized split spills to disk.
    """
    with _SPLIT_SIZE_LOCK:
        override = (
            _SPLIT_SIZE_REF_COUNTS.setdefault(spark, 0) > 0
            or spark.conf.get(_SPLIT_SIZE_SETTING, None) is None
        )
        if override:
            _SPLIT_SIZE_REF_COUNTS[spark] += 1
            spark.conf.set(_SPLIT_SIZE_SETTING, "16m")
    try:
        yield
    finally:
        with _SPLIT_SIZE_LOCK:
            if override:
                _SPLIT_SIZE_REF_COUNTS[spark] -= 1
                if not _SPLIT_SIZE_REF_COUNTS[spark]:
                    spark.conf.unset(_SPLIT_SIZE_SETTING)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``action(*args)`` to a thread pool, in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that short jobs use the cores that long ones leave idle."""
    with background(spark) as submit:
        return [future.result() for future in [submit(action) for action in actions]]
