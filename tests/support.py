"""Test helpers for writing small input tables and comparing results."""

import csv
import io
import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time
from importlib.resources import files
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hearthline.filesystem import publish_text
from hearthline.sources.tables import LOOKUP_TABLES, SCHEMAS
from tests.models.values import group_by_key


def sample_folder(name: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / name


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timezone-aware timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


class Tables:
    """Lazily loads the Parquet tables in a folder as lists of Python objects."""

    def __init__(self, folder: Path):
        self.folder = folder

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        if name not in SCHEMAS:
            raise AttributeError(name)
        setattr(
            self,
            name,
            [
                SimpleNamespace(**row)
                for row in collect_dicts(pq.read_table(self.folder / f"{name}.parquet"))
            ],
        )
        return getattr(self, name)

    def only(self, workbooks: Iterable[SimpleNamespace]) -> "Tables":
        """Return a copy restricted to the given workbooks and their cells."""
        if "cells_by_file" not in vars(self):
            self.cells_by_file = group_by_key(
                self.sheet_cells, lambda cell: cell.file_id
            )
        subset = Tables(self.folder)
        vars(subset).update(
            {name: getattr(self, name) for name in (*LOOKUP_TABLES, "hopper_history")}
        )
        subset.workbooks = list(workbooks)
        file_ids = {workbook.file_id for workbook in subset.workbooks}
        subset.sheet_cells = [
            cell for file_id in file_ids for cell in self.cells_by_file[file_id]
        ]
        return subset

    def query(self, sql: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table_path in self.folder.glob("*.parquet"):
                if re.search(rf"\b{table_path.stem}\b", sql):
                    connection.register(table_path.stem, pq.read_table(table_path))
            return collect_dicts(pa.table(connection.sql(sql)))


def read_library_sql(package: str, name: str) -> str:
    return (files(f"hearthline.{package}") / "sql" / f"{name}.sql").read_text()


def add_rows(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Append one file to a table atomically, since a stream may be reading it. Omitted columns are null."""
    schema = pq.read_schema(sample_folder("sf0.001") / f"{name}.parquet")
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"part-{uuid.uuid4().hex}.parquet")


def read_config_rows(name: str) -> list[dict]:
    return collect_dicts(pq.read_table(sample_folder("sf0.001") / f"{name}.parquet"))


def read_feed_rules(feed: str) -> list[dict]:
    spec_ids = {
        spec["spec_id"]
        for spec in read_config_rows("sheet_specs")
        if spec["feed"] == feed
    }
    return [
        rule for rule in read_config_rows("field_rules") if rule["spec_id"] in spec_ids
    ]


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a folder. Lookup tables default to the sample data and the others to empty."""
    for name in SCHEMAS:
        add_rows(
            folder,
            name,
            tables.get(name, read_config_rows(name) if name in LOOKUP_TABLES else []),
        )
    return str(folder)


def cell(value) -> dict:
    """Convert a Python value to ``sheet_cells`` columns. A dictionary is returned unchanged."""
    match value:
        case dict():
            return value
        case bool():
            return {"kind": "bool", "txt": str(value).upper()}
        case int() | float():
            return {"kind": "number", "num": float(value)}
        case datetime():
            return {"kind": "datetime", "ts": value}
        case date():
            return {"kind": "datetime", "ts": datetime.combine(value, time())}
        case time():
            return {"kind": "time", "txt": value.isoformat()}
    return {"kind": "text", "txt": value}


class WorkbookBuilder:
    """Builds the ``workbooks`` and ``sheet_cells`` tables from sheets given as lists of rows."""

    def __init__(self):
        self.workbooks, self.cells = [], []

    def add(self, source: str, sheets: dict[str, list[list]], **columns) -> int:
        file_id = len(self.workbooks) + 1
        workbook = dict(
            file_id=file_id, site_id=1, source_name=source, file_path=f"/{source}.xlsx"
        )
        workbook |= {"fetched_at": datetime(2026, 4, 2), **columns}
        self.workbooks.append(workbook)
        for sheet_idx, (name, rows) in enumerate(sheets.items(), start=1):
            self.cells += [
                dict(
                    cell(value),
                    file_id=file_id,
                    site_id=workbook["site_id"],
                    sheet_idx=sheet_idx,
                    sheet_name=name,
                    row_no=row_no,
                    col_no=col_no,
                )
                for row_no, row in enumerate(rows, start=1)
                for col_no, value in enumerate(row, start=1)
                if value is not None
            ]
        return file_id

    def write(self, folder: Path, **other_tables: Iterable[dict]) -> str:
        return write_tables(
            folder, workbooks=self.workbooks, sheet_cells=self.cells, **other_tables
        )


def payload(**amounts: float | None) -> list[dict]:
    return [{"field_name": name, "amount": amount} for name, amount in amounts.items()]


def _sort_key(values: Iterable) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in values
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows match by column name, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        collect_dicts(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted((actual or expected or [{}])[0], key=float_columns.__contains__)
    left, right = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(left) == len(
        right
    ), f"{columns}: extra {left[len(right):][:3]}, missing {right[len(left):][:3]}"


def read_latest_output(
    spark: SparkSession, out_dir: Path | str, name: str
) -> DataFrame:
    """Read the named Parquet output from the latest run that wrote it."""
    return spark.read.parquet(str(max(Path(out_dir).glob(f"runs/*/{name}"))))


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of all CSV files under a folder, in file path order."""
    return [
        row
        for path in sorted(folder.rglob("*.csv"))
        for row in csv.DictReader(io.StringIO(path.read_text()))
    ]


def corrupt_parquet_files(
    folder: Path, pattern: str, but: Iterable[str] = (), keep_footers: bool = False
) -> None:
    """Corrupt Parquet files, preserving their size and mtime, so that any job that reads one fails."""
    paths = [
        path
        for path in folder.rglob(pattern)
        if not any(f"={name}" in str(path) for name in but)
    ]
    assert paths
    for path in paths:
        content = path.read_bytes()
        file_stat = path.stat()
        footer = (
            content[-8 - int.from_bytes(content[-8:-4], "little") :]
            if keep_footers
            else b""
        )
        path.write_bytes(footer.rjust(len(content), b"\xff"))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


@contextmanager
def failing_writes(path_part: str) -> Iterator[None]:
    """Fail writes to the matching keyed tables after the data is written but before the new version is committed."""

    def publish_or_fail(spark, path, *args, **options):
        if path_part in path:
            raise OSError("storage is unreachable")
        publish_text(spark, path, *args, **options)

    with mock.patch("hearthline.sinks.tables.publish_text", publish_or_fail):
        yield
