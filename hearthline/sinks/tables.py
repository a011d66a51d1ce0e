"""Keyed Parquet tables with atomic merges that rewrite only the affected partitions.

Plain Parquet has no ``MERGE``, and overwriting in place can lose data if a job fails midway. A merge therefore writes
its partitions to a new folder, then commits a small manifest that lists the current folder of every partition.
Readers see the previous version until the commit. Files are never deleted, and a table supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, pmod, trunc
from pyspark.sql.types import StructType

from hearthline.filesystem import find_max_name, list_names, publish_text, read_text
from hearthline.functions.dates import local_day
from hearthline.operators import merge
from hearthline.runtime import collect_config_rows

log = logging.getLogger(__name__)

GRAINS = ("month", "day")
_PARTITION_COLUMN = "period"
# Partition for rows without a time value. It sorts after all dates.
UNDATED_PARTITION = "undated"
# Maximum write tasks for a full-month partition; smaller partitions use one. Oversized partitions are split further.
_WRITERS_PER_MONTH = 8


@dataclass(frozen=True)
class TableSpec:
    """A table's name, key columns, and the date or timestamp column it is partitioned by.

    ``section`` is a SQL expression, determined by the key, that subpartitions each period, or partitions the table
    on its own if there is no time column. If the time column is not part of the key, an update can move a row to
    another partition; the SQL predicate ``movable`` restricts which rows can move. ``grain`` overrides the warehouse
    default. For ``index``, see :mod:`hearthline.sinks.indexed`. ``gathered`` rebalances rows by partition before
    writing, and can be disabled if each write targets a single partition.
    """

    name: str
    keys: Sequence[str]
    time: str | None
    section: str | None = None
    movable: str | None = None
    grain: str | None = None
    index: str | None = None
    gathered: bool = True


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot that maps each partition to its data folder."""

    number: int
    schema: StructType
    grain: str
    folders: dict[str, str]


class KeyedTable:
    """A table at ``path``, partitioned by local month or day. ``grain`` applies when it is created or replaced."""

    def __init__(
        self, spark: SparkSession, path: str, table: TableSpec, grain: str = "month"
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")
        self.spark = spark
        self.path = path
        self.table = table
        self.keys = list(table.keys)
        self.time = table.time
        self.grain = table.grain or grain

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, or 0 if the table does not exist."""
        name = find_max_name(self.spark, f"{self.path}/versions", "[0-9]" * 8 + ".json")
        return int(name.removesuffix(".json")) if name else 0

    def periods(self) -> list[str]:
        """Return the non-empty partitions in sorted order, each named by its start date."""
        return sorted(self._current().folders)

    def read(self, if_absent: StructType | str | None = None) -> DataFrame:
        """Read the current version. A missing table reads as empty if ``if_absent`` provides a schema."""
        if if_absent is not None and not self.exists():
            return self._scan(if_absent, [])
        current = self._current()
        return self._scan(current.schema, current.folders.values())

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that contain, or would contain, any row of ``df``."""
        current = self._current()
        return self._scan_periods(current, self._periods_touched(current, df))

    def read_split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return ``(recent, older)`` rows, where ``recent`` starts at the last stored partition before ``df``."""
        current = self._current()
        earliest = min(self._periods_touched(current, df), default=UNDATED_PARTITION)
        older_partitions = set(
            sorted(partition for partition in current.folders if partition < earliest)[
                :-1
            ]
        )
        recent_df = self._scan_periods(
            current, current.folders.keys() - older_partitions
        )
        return recent_df, (
            self._scan_periods(current, older_partitions) if older_partitions else None
        )

    def changes_since(self, number: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after contents of the partitions changed since version ``number``."""
        current = self._current()
        previous = (
            self._read_version(number) if number else replace(current, folders={})
        )
        partitions = {
            partition
            for partition, _ in current.folders.items() ^ previous.folders.items()
        }
        return self._scan_periods(previous, partitions), self._scan_periods(
            current, partitions
        )

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``df``. A derived table passes its source table's version as ``number``."""
        self._publish(
            TableVersion(number or self.version() + 1, df.schema, self.grain, {}), df
        )

    def upsert(
        self,
        updates: DataFrame,
        version: Sequence[str] = (),
        deletes: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``deletes``, then upsert one row per key using :func:`merge.upsert`.

        The first write sets the table's schema; later updates are conformed to it.
        """
        if not self.exists():
            self.replace(updates)
            return
        updates = merge.conform_to_schema(updates, self._current().schema, self.keys)

        def apply_changes(stored_df: DataFrame) -> DataFrame:
            remaining_df = (
                stored_df
                if deletes is None
                else merge.apply_tombstones(stored_df, deletes, self.keys, version)
            )
            return merge.upsert(remaining_df, updates, self.keys, version)

        self.rewrite(
            updates if deletes is None else merge.union_all([updates, deletes]),
            apply_changes,
        )

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        initial_df: DataFrame | None = None,
        number: int | None = None,
    ) -> None:
        """Rewrite the partitions that :meth:`read_around` selects for ``affected_df`` by applying ``transform``.

        ``initial_df`` is used as the existing content if the table does not exist yet. ``number`` works as in
        :meth:`replace`, and that version is committed even if no partitions are affected.
        """
        if initial_df is not None and not self.exists():
            self.replace(transform(initial_df), number)
            return
        current = self._current()
        partitions = self._periods_touched(current, affected_df)
        if partitions or number:
            unchanged = {
                partition: folder
                for partition, folder in current.folders.items()
                if partition not in partitions
            }
            next_version = replace(
                current, number=number or current.number + 1, folders=unchanged
            )
            self._publish(
                next_version, transform(self._scan_periods(current, partitions))
            )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version does not reference, for cleanup by a retention policy.

        Call this only when no write is in progress, as the folder of an uncommitted merge would be listed too.
        """
        in_use = {folder.split("/")[1] for folder in self._current().folders.values()}
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in list_names(self.spark, data_dir)
            if name not in in_use
        ]

    def _period(self, version: TableVersion) -> Column:
        period = lit(UNDATED_PARTITION)
        if self.time:
            is_timestamp = version.schema[self.time].dataType.typeName() == "timestamp"
            day = local_day(self.time) if is_timestamp else col(self.time).cast("date")
            start = day if version.grain == "day" else trunc(day, "month")
            period = coalesce(start.cast("string"), period)
        if not self.table.section:
            return period
        section = expr(
            f"left(regexp_replace(lower(string({self.table.section})), r'\\W', ''), 64)"
        )
        return concat_ws("_", period, section)

    def _periods_of(self, current: TableVersion, df: DataFrame) -> set[str]:
        return {
            row[0]
            for row in collect_config_rows(
                df.select(self._period(current)).distinct(), "periods"
            )
        }

    def _periods_touched(self, current: TableVersion, df: DataFrame) -> set[str]:
        partitions = self._periods_of(current, df)
        if not self.time or self.time in self.keys:
            return partitions
        return partitions | self._periods_left(current, df, partitions)

    def _periods_left(
        self, current: TableVersion, df: DataFrame, target_partitions: set[str]
    ) -> set[str]:
        """Find the partitions that rows move out of when their time changes. Rows only move within a section."""
        movable_df = df.where(self.table.movable) if self.table.movable else df
        destinations = (
            self._periods_of(current, movable_df)
            if self.table.movable
            else target_partitions
        )
        sections = {name.partition("_")[2] for name in destinations}
        candidates = {
            name for name in current.folders if name.partition("_")[2] in sections
        } - target_partitions
        if not candidates:
            return set()
        moved_df = self._scan_periods(current, candidates).join(
            movable_df.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        return self._periods_of(current, moved_df)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"

    def _current(self) -> TableVersion:
        number = self.version()
        if not number:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read_version(number)

    def _read_version(self, number: int) -> TableVersion:
        manifest = json.loads(read_text(self.spark, self._version_file(number)))
        return TableVersion(
            number,
            StructType.fromJson(manifest["schema"]),
            manifest["grain"],
            manifest["folders"],
        )

    def _scan_periods(self, current: TableVersion, partitions: set[str]) -> DataFrame:
        return self._scan(
            current.schema,
            [
                folder
                for partition, folder in current.folders.items()
                if partition in partitions
            ],
        )

    def _scan(self, schema: StructType | str, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = self.spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if paths else df.limit(0)

    def _publish(self, version: TableVersion, df: DataFrame) -> None:
        """Write ``df`` and commit its partitions together with those already listed in ``version``."""
        folder = f"data/{uuid.uuid4().hex}"
        is_whole_month = version.grain == "month" and not self.table.section
        writer_id = pmod(
            F.hash(*self.keys), lit(_WRITERS_PER_MONTH if is_whole_month else 1)
        )
        tagged_df = df.withColumns(
            {_PARTITION_COLUMN: self._period(version), "_writer": writer_id}
        )
        balanced_df = (
            tagged_df.hint("rebalance", _PARTITION_COLUMN, "_writer")
            if self.table.gathered
            else tagged_df
        )
        balanced_df.drop("_writer").write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{folder}"
        )

        names = [
            name
            for name in list_names(self.spark, f"{self.path}/{folder}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        new_folders = {name.partition("=")[2]: f"{folder}/{name}" for name in names}
        if new_folders.keys() & version.folders.keys():
            raise ValueError(
                f"a merge into {self.path} produced rows in periods that it had not read"
            )
        manifest = {
            "schema": version.schema.jsonValue(),
            "grain": version.grain,
            "folders": version.folders | new_folders,
        }
        publish_text(
            self.spark,
            self._version_file(version.number),
            json.dumps(manifest),
            f"{self.path}/{folder}",
        )
        log.info(
            "%s: published version %d, %d periods written",
            self.path,
            version.number,
            len(new_folders),
        )
