"""Layout of the output folder that jobs write to.

::

    targets/<target>/<table>    one copy of each keyed table per target
    tables/<table>              keyed tables persisted between runs, such as job state
    runs/<run id>/<name>        a run's reports, quarantined rows and exports
    change_lists/<job>          table versions from which a job's changes are still to be listed
    audit/                      load status reports
    checkpoints/<stream>        streaming checkpoints
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.batches import TARGETS
from hearthline.runtime import new_shared_path, run_concurrently
from hearthline.sinks.indexed import IndexedTable
from hearthline.sinks.tables import KeyedTable, TableSpec

log = logging.getLogger(__name__)

# Spark config key for the default partition granularity.
GRAIN_SETTING = "spark.hearthline.tableGrain"


class Warehouse:
    """Access to an output folder for a single run. ``root`` defaults to a new folder on the cluster's shared storage.

    ``grain`` is the partition granularity of new tables, and therefore the unit of rewrite. Use ``day`` when
    rewriting a month for every small update is too expensive.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        targets: Sequence[str] = TARGETS,
        grain: str | None = None,
    ):
        self.spark = spark
        self.root = (root or new_shared_path(spark, "warehouse")).rstrip("/")
        self.targets = tuple(targets)
        self.grain = grain or spark.conf.get(GRAIN_SETTING, "month")
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def next_run(self) -> "Warehouse":
        """Return the same warehouse with a new run id, e.g. for a stream's next micro-batch."""
        return Warehouse(self.spark, self.root, self.targets, self.grain)

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return an internal table that persists between runs."""
        return self._open("tables", spec)

    def target_table(self, target: str, spec: TableSpec) -> KeyedTable:
        """Return the given target's copy of a table."""
        return self._open(f"targets/{target}", spec)

    def run_path(self, name: str) -> str:
        """Return the path of the named output for this run."""
        return f"{self.root}/runs/{self.run_id}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a run output as Parquet and return a DataFrame that reads it back."""
        path = self.run_path(name)
        df.write.parquet(path)
        log.info("%s: written", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_all(self, **outputs: DataFrame) -> dict[str, DataFrame]:
        """Write several outputs concurrently with :meth:`save`."""
        return run_concurrently(
            self.spark,
            {name: partial(self.save, df, name) for name, df in outputs.items()},
        )

    def write_targets(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` concurrently with each target's name.

        Writes are not atomic across targets: each succeeds or fails independently, and a ``PartialFailureError``
        lists the failed targets.
        """
        run_concurrently(
            self.spark, {target: partial(write_fn, target) for target in self.targets}
        )

    def _open(self, folder: str, spec: TableSpec) -> KeyedTable:
        table_cls = IndexedTable if spec.index else KeyedTable
        return table_cls(
            self.spark, f"{self.root}/{folder}/{spec.name}", spec, self.grain
        )
