"""Exact deduplication against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest. New digests are shuffled into matching buckets and
sort-merge joined with it. Each append writes a *run* of one sorted file per bucket, and runs are joined in place, so
the index itself is not shuffled, sorted or rewritten as it grows. Texts are read once and never leave the JVM.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from hearthline.filesystem import (
    exists,
    get_file_size,
    publish_text,
    qualify_uri,
    read_text,
)
from hearthline.llm.corpus import ascii_lower_text
from hearthline.runtime import materialize, scratch_scope

# Up to this many of the largest runs are joined individually. The rest share one join, which requires a sort.
MAX_MERGED_RUNS = 8
# Lets a bucketed scan report its sort order when it reads one file per bucket.
_OUTPUT_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"
# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID_PATTERN = re.compile(r"/part-\d+-([-0-9a-f]{36})[^/]*$")


class DigestIndex:
    """Persistent mapping from each digest seen to the id of its retained document. Supports one writer at a time.

    ``buckets`` applies only when the index is created, and defaults to the session's shuffle partition count. Use the
    index as a context manager: the table is registered in the catalog on entry and dropped on exit; its files persist.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets_path = f"{path}/_buckets"
        if not exists(spark, buckets_path):
            publish_text(
                spark,
                buckets_path,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
                path,
            )
        self.buckets = int(read_text(spark, buckets_path))
        self._spark = spark
        self._path = path
        self._table = f"digest_index_{uuid.uuid4().hex}"

    def __enter__(self) -> "DigestIndex":
        self._spark.sql(
            f"CREATE TABLE {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=unquote(qualify_uri(self._spark, self._path)),
        )
        self._reported_order = self._spark.conf.get(_OUTPUT_ORDERING_CONF)
        self._spark.conf.set(_OUTPUT_ORDERING_CONF, True)
        return self

    def __exit__(self, *error) -> None:
        self._spark.conf.set(_OUTPUT_ORDERING_CONF, self._reported_order)
        self._spark.sql(f"DROP TABLE {self._table}")

    def entries(self) -> DataFrame:
        return self._spark.table(self._table)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows (one per ``digest``) missing from the index, using a bucketed sort-merge anti-join."""
        rows = df.repartition(self.buckets, "digest")
        for run in self._runs():
            rows = rows.join(run.hint("merge"), "digest", "left_anti")
        return rows

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``keep_id`` to a DataFrame with one row per ``digest``; it is null for digests not in the index."""
        rows = df.repartition(self.buckets, "digest").withColumn(
            "keep_id", lit(None).cast("bigint")
        )
        for run in self._runs():
            rows = rows.join(
                run.selectExpr("digest", "keep_id AS _found").hint("merge"),
                "digest",
                "left",
            )
            rows = rows.withColumn("keep_id", coalesce("keep_id", "_found")).drop(
                "_found"
            )
        return rows

    def add(self, digests: DataFrame) -> None:
        """Append each new ``digest`` with its largest ``doc_id``. This operation is idempotent."""
        with scratch_scope(self._spark):
            # Materialize first, or the optimizer joins a small index to the unaggregated rows, which sends all
            # duplicates of a text to one task.
            candidates = materialize(
                digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
            )
            self._append_unknown(candidates)

    def absorb(self, other: "DigestIndex") -> None:
        """Append the entries of ``other`` whose digests are missing from this index, as one sorted file per bucket.

        Merging into a new index compacts one that has had many appends, or rebuckets it to suit its current size.
        No shuffle is needed if both indexes have the same bucket count.
        """
        self._append_unknown(other.entries())

    def _append_unknown(self, entries: DataFrame) -> None:
        self.unknown(entries).write.insertInto(self._table)

    def _runs(self) -> Iterator[DataFrame]:
        """Yield the entries as disjoint DataFrames. Digests are uniform, so any one file indicates its run's size."""
        file_by_write_id = {
            _WRITE_ID_PATTERN.search(uri)[1]: uri for uri in self.entries().inputFiles()
        }
        largest_runs = sorted(
            file_by_write_id,
            key=lambda write_id: -get_file_size(
                self._spark, file_by_write_id[write_id]
            ),
        )[:MAX_MERGED_RUNS]
        file_name = col("_metadata.file_name")
        for write_id in largest_runs:
            yield self.entries().where(file_name.contains(write_id))
        if not file_by_write_id:
            # Without at least one join, Spark would disable the bucketed scan of the source index in absorb().
            yield self.entries()
        elif len(file_by_write_id) > len(largest_runs):
            yield self.entries().where(~file_name.rlike("|".join(largest_runs)))


def deduplicate(docs: DataFrame, index: DigestIndex, commits: int = 1) -> DataFrame:
    """Add documents to the index and flag which ones to keep.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. A text already in
    the index keeps its recorded document, and a new text keeps its largest ``doc_id``. The index is updated in
    ``commits`` batches, largest ids first, so an interrupted backfill retains its progress.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text),
    ``kept`` and ``text_sha256`` (computed over the untruncated text). Null ids rank lowest. Among rows with the same
    id and text, only one is kept. Extra columns are ignored, and empty input produces an empty result.
    """
    digest = unhex(sha2(ascii_lower_text(), 256))
    rows = materialize(
        docs.select(
            col("doc_id").cast("bigint"),
            digest.alias("digest"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    for batch in _split_by_descending_id(rows, commits):
        index.add(batch)
    groups = rows.groupBy("digest").agg(
        count("*").alias("group_size"),
        F.max(struct("doc_id", "row_no"))["row_no"].alias("best_row"),
    )
    # Materializing the lookup lets adaptive query execution split a skewed group of duplicates in this join.
    return rows.join(materialize(index.look_up(groups)), "digest").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "row_no = best_row AND doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def _split_by_descending_id(df: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split the rows into roughly equal batches by ``doc_id`` range, largest ids first."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = df.approxQuantile("doc_id", quantiles, 0.01) if quantiles else []
    for bound in sorted(set(map(int, bounds)), reverse=True):
        is_above = coalesce(expr(f"doc_id > {bound}"), lit(False))
        yield df.where(is_above)
        df = df.where(~is_above)
    yield df
