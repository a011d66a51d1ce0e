"""Keyed tables with a secondary index that maps a key with no timestamp to the partitions containing it.

The index is a separate small table, partitioned by site, that shares the version number of its base table. After a
write, or a failure between the table and index writes, it catches up by reading only the partitions that changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from hearthline.runtime import collect_config_rows, materialize, scratch_scope
from hearthline.sinks.tables import KeyedTable, TableSpec, TableVersion

_INDEX_TABLE = TableSpec(
    "index", ("key", "held_in"), None, section="pmod(key.site_id, 256)"
)
# For tables spanning at most this many months or days, a full scan is cheaper than maintaining an index.
SMALL_PARTITION_COUNT = 3


class IndexedTable(KeyedTable):
    """A :class:`KeyedTable` with a secondary index.

    The ``index`` expression gives each row's index key: a struct with a ``site_id``, several such structs, or null.
    """

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the current version of the partitions that contain any index key of the given rows."""
        current = self._current()
        return self._scan_periods(current, self._periods_holding(current, rows))

    def index(self) -> KeyedTable:
        """Build or refresh the index and return it, with one row per ``key`` and partition (``held_in``)."""
        index = self._index_table()
        current = self._current()
        if not index.exists():
            index.replace(self._locations(current, self.read()), current.number)
        elif index.version() < current.number:
            before, after = self.changes_since(index.version())
            old_entries = self._locations(self._read_version(index.version()), before)
            new_entries = self._locations(current, after)
            signed_entries = old_entries.withColumn("gain", lit(-1)).union(
                new_entries.withColumn("gain", lit(1))
            )
            with scratch_scope(self.spark):
                changes = materialize(
                    signed_entries.groupBy(*index.keys)
                    .agg(F.sum("gain").alias("gain"))
                    .where("gain != 0")
                )
                inserts = changes.where("gain > 0").drop("gain")
                index.rewrite(
                    changes,
                    lambda existing: existing.join(
                        changes, index.keys, "left_anti"
                    ).union(inserts),
                    number=current.number,
                )
        return index

    def _index_table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/index", _INDEX_TABLE)

    def _is_indexed(self, current: TableVersion) -> bool:
        date_prefixes = {period.partition("_")[0] for period in current.folders}
        return (
            len(date_prefixes) > SMALL_PARTITION_COUNT or self._index_table().exists()
        )

    def _keys(self, rows: DataFrame, *extra_cols: Column) -> DataFrame:
        return (
            rows.select(expr(self.table.index).alias("key"), *extra_cols)
            .where("key IS NOT NULL")
            .distinct()
        )

    def _locations(self, version: TableVersion, rows: DataFrame) -> DataFrame:
        return self._keys(rows, self._period(version).alias("held_in"))

    def _periods_holding(self, current: TableVersion, rows: DataFrame) -> set[str]:
        keys = self._keys(rows)
        index_entries = (
            self.index().read_around(keys)
            if self._is_indexed(current)
            else self._locations(current, self.read())
        )
        matched_partitions = (
            index_entries.join(keys, "key", "left_semi").select("held_in").distinct()
        )
        return {
            row.held_in for row in collect_config_rows(matched_partitions, "periods")
        }

    def _periods_left(
        self, current: TableVersion, rows: DataFrame, target_partitions: set[str]
    ) -> set[str]:
        if not self._is_indexed(current):
            return super()._periods_left(current, rows, target_partitions)
        return (
            set()
            if current.folders.keys() <= target_partitions
            else self._periods_holding(current, rows)
        )

    def _publish(self, version: TableVersion, rows: DataFrame) -> None:
        super()._publish(version, rows)
        if self._is_indexed(self._current()):
            self.index()
