"""Helpers for running vectorized Python on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from hearthline.filesystem import get_hadoop_path, qualify_uri, write_bytes
from hearthline.runtime import new_shared_path

# Processing a text batch allocates about 20x its size in intermediate arrays.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_initialized_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors once per context, and default the Arrow batch size limit to ``BATCH_BYTES``."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    context = spark.sparkContext
    # If the package is not a directory, it was imported from an archive that Spark already distributes.
    if context in _initialized_contexts or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{new_shared_path(spark, 'library')}.zip"
    write_bytes(spark, path, archive.getvalue())
    fs, hadoop_path = get_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    context.addPyFile(qualify_uri(spark, path))
    _initialized_contexts.add(context)


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy it on exit. Materialize dependent results inside the block."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def map_column(
    spark: SparkSession,
    column: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``kernel`` to batches of a column as an Arrow UDF. ``return_type`` is the DDL type of its output."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield kernel(values).cast(arrow_type)
        _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Mapping]],
    schema: str,
    min_bytes: int = 0,
) -> DataFrame:
    """Flat-map record batches with ``kernel``, which yields each output batch as a mapping of column name to array.

    Consecutive batches within a partition are first concatenated until they reach ``min_bytes``.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        for batch in batches:
            while (
                batch.nbytes < min_bytes
                and (next_batch := next(batches, None)) is not None
            ):
                batch = pa.concat_batches([batch, next_batch])
            yield from kernel(batch)

    return map_partitions(df, apply, schema)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but ``kernel`` receives an iterator over all batches of a partition."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
        _release_memory()

    return df.mapInArrow(apply, schema)


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by a non-null column, yielding each key with an iterator over its batch slices."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fields = pa.table({column: batch[column]}).flatten().columns
            key_changed = np.any(
                [pc.not_equal(field[1:], field[:-1]).to_numpy() for field in fields],
                axis=0,
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            ):
                yield batch.slice(start, end - start)

    return groupby(iter_slices(), lambda batch_slice: batch_slice[column][0])


def make_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length Arrow or NumPy arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def _release_memory() -> None:
    """Release unused Arrow memory, which an idle pooled worker would otherwise retain from its largest batch."""
    pa.default_memory_pool().release_unused()
