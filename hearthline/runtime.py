"""Helpers for materializing intermediate results, collecting small config tables and running writes concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from hearthline.filesystem import get_file_size, get_hadoop_path

Result = TypeVar("Result")

MAX_SETTINGS_ROWS = 200_000
MAX_PARALLEL_STEPS = 12
_MAX_SMALL_FILES = 256
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthline-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside the block."""
    scratch_dir = new_shared_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, hadoop_path = get_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted with the current :func:`scratch_scope`, or on application exit if there is none."""
    scratch_dir = _scratch_folder.get()
    if not scratch_dir:
        scratch_dir = new_shared_path(spark, "scratch")
        fs, hadoop_path = get_hadoop_path(spark, scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet at a :func:`new_scratch_path` and read it back, so it is computed only once.

    The result survives executor loss and gives Spark accurate size statistics for choosing broadcast joins.
    It is bound to ``session``, which defaults to the DataFrame's own session.
    """
    spark = session or frame.sparkSession
    return _store(frame, new_scratch_path(spark), spark)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build``, and delete any intermediate tables it materialized."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store(build(), path, spark)


def materialize_partitioned(frame: DataFrame, column: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``column`` so that filters on it can prune partitions.

    Tasks use concurrent output writers, which avoids a sort when there are few distinct values.
    """
    return _materialize_with_conf(
        {_MAX_OPEN_FILES_CONF: _MAX_OPEN_FILES}, frame, column
    )


def materialize_with_parallelism(frame: DataFrame, min_partitions: int) -> DataFrame:
    """Like :func:`materialize`, but with at least ``min_partitions`` shuffle partitions per aggregate, window and join.

    By default Spark uses a fixed number of shuffle partitions and may coalesce them down to one per core, so
    partition size grows with the input.
    """
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    if min_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return materialize(frame)
    return _materialize_with_conf(
        {
            _SHUFFLE_PARTITIONS_CONF: max(min_partitions, shuffle_partitions),
            _COALESCE_PARTITIONS_CONF: False,
        },
        frame,
    )


def _materialize_with_conf(
    settings: Mapping[str, int | bool],
    frame: DataFrame,
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize a DataFrame with the given Spark config overrides.

    The overrides are set in an isolated session: Spark reads its config both when planning a write and when
    executing it, so changing the shared session would affect concurrent writes.
    """
    spark = frame.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited_conf, **settings}.items():
        write_session.conf.set(name, value)
    frame.createGlobalTempView(view_name)
    try:
        rows = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return _store(rows, new_scratch_path(spark), spark, partition_by)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _store(
    frame: DataFrame, path: str, spark: SparkSession, partition_by: str | None = None
) -> DataFrame:
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def is_small(frame: DataFrame, max_bytes: int) -> bool:
    """Return whether a DataFrame's input files total at most ``max_bytes``, without triggering a Spark job.

    Intended for stored tables, filtered or not. A DataFrame with no input files has unknown size and counts as large.
    """
    files = frame.inputFiles()
    if not 0 < len(files) <= _MAX_SMALL_FILES:
        return False
    return sum(get_file_size(frame.sparkSession, uri) for uri in files) <= max_bytes


def collect_config_rows(
    frame: DataFrame, description: str, limit: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect rows needed to build a query plan, such as specs or column names, raising if there are more than ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


class PartialFailureError(RuntimeError):
    """Raised when some independent steps fail. ``failures`` maps their names to their errors; all other steps completed."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently in a thread pool and return their results by name.

    A failed step does not cancel the others. Once all have finished, any failures are raised as one :class:`PartialFailureError`.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise PartialFailureError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}
