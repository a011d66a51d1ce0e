"""Parse xlsx workbooks into the cell table.

Python only extracts raw values from each file's XML. Type inference and conversion run in Spark.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, regexp_replace, substring, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hearthline.functions.clocks import SECONDS_PER_DAY
from hearthline.functions.dates import timestamp_at_seconds

UNREADABLE = "unreadable"

# Built-in ECMA-376 number format ids for dates and for time-only values.
_DATE_FORMAT_IDS = (14, 15, 16, 17, 22)
_TIME_FORMAT_IDS = (18, 19, 20, 21, 45, 46, 47)
_FORMAT_LITERAL_PATTERN = r'"[^"]*"|\[[^\]]*\]|\\.'
# Serial numbers of 0001-01-01 and 10000-01-01 in the 1900 date system, and the offset of the 1904 date system.
_FIRST_SERIAL, _END_SERIAL = -693_593, 2_958_466
_EPOCH_1904_OFFSET_DAYS = 1_462
# UTF-16 code units that XML cannot represent are escaped, e.g. _x000D_.
_ESCAPE_PATTERN = "(?:_x[0-9A-Fa-f]{4}_)+"
_CELLS_PER_BATCH = 50_000

_RAW_CELL_SCHEMA = pa.schema(
    [
        ("sheet_idx", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int32()),
        ("col_no", pa.int32()),
        ("cell_type", pa.string()),
        ("raw", pa.string()),
        ("format_id", pa.int32()),
        ("format_code", pa.string()),
        ("epoch_1904", pa.bool_()),
    ]
)


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Parse each workbook in the ``file_bytes`` column into one row per cell that has a value.

    The other columns of ``files`` are passed through to every cell. Formulas return their cached values. A file that
    is not a readable xlsx package produces a single row of kind ``unreadable`` and does not affect other files.
    """
    passthrough_fields = [field for field in files.schema if field.name != "file_bytes"]
    passthrough_cols = [field.name for field in passthrough_fields]
    raw_df = files.mapInArrow(
        _make_workbook_parser(passthrough_cols),
        StructType(passthrough_fields + from_arrow_schema(_RAW_CELL_SCHEMA).fields),
    )

    kind, serial = col("kind"), col("serial")
    typed_df = raw_df.withColumn(
        "serial", when(col("cell_type") == "n", col("raw").try_cast("double"))
    )
    typed_df = typed_df.withColumn("kind", _infer_cell_kind(serial)).withColumn(
        "moment", _parse_cell_timestamp(serial)
    )
    text = (
        when(
            kind == "bool",
            when(col("raw").isin("1", "true"), "TRUE").otherwise("FALSE"),
        )
        .when(kind == "time", substring(col("moment").cast("string"), 12, 8))
        .when(kind.isin("text", "error"), col("raw"))
    )
    return typed_df.select(
        *passthrough_cols,
        "sheet_idx",
        "sheet_name",
        "row_no",
        "col_no",
        "kind",
        text.alias("txt"),
        when(kind == "number", serial).alias("num"),
        when(kind == "datetime", col("moment")).alias("ts"),
    )


def _infer_cell_kind(serial: Column) -> Column:
    cell_type = col("cell_type")
    format_id = col("format_id")
    format_tokens = regexp_replace("format_code", _FORMAT_LITERAL_PATTERN, "")
    serial_1900 = serial + when(col("epoch_1904"), _EPOCH_1904_OFFSET_DAYS).otherwise(0)
    is_valid_serial = (serial_1900 >= _FIRST_SERIAL) & (
        serial_1900 < _END_SERIAL - 0.5 / SECONDS_PER_DAY
    )
    return (
        when(cell_type == UNREADABLE, UNREADABLE)
        .when(cell_type == "b", "bool")
        .when(cell_type == "e", "error")
        .when(cell_type == "d", "datetime")
        .when(
            is_valid_serial
            & (format_id.isin(*_DATE_FORMAT_IDS) | format_tokens.rlike("[dDyY]")),
            "datetime",
        )
        .when(
            is_valid_serial
            & (format_id.isin(*_TIME_FORMAT_IDS) | format_tokens.rlike("[hHsS]")),
            "time",
        )
        .when(F.abs(serial) < float("inf"), "number")
        .otherwise("text")
    )


def _parse_cell_timestamp(serial: Column) -> Column:
    # The 1900 date system includes the nonexistent 1900-02-29, so earlier serials need an epoch one day later.
    epoch = (
        when(col("epoch_1904"), "1904-01-01")
        .when((serial > 0) & (serial < 60), "1899-12-31")
        .otherwise("1899-12-30")
    )
    seconds = bround(serial.try_cast("decimal(27,20)") * SECONDS_PER_DAY).cast("bigint")
    return when(col("cell_type") == "d", col("raw").try_cast("timestamp_ntz")).when(
        col("kind").isin("datetime", "time"), timestamp_at_seconds(epoch, seconds)
    )


def _make_workbook_parser(
    passthrough_cols: list[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. Helpers are nested so that they are serialized with it to the executors."""

    def unescape(text: str) -> str:
        def decode_escapes(match: re.Match) -> str:
            return bytes.fromhex(re.sub("_x|_", "", match[0])).decode(
                "utf-16-be", "replace"
            )

        return re.sub(_ESCAPE_PATTERN, decode_escapes, text) if "_x" in text else text

    def parse_rich_text(item: ElementTree.Element) -> str:
        return "".join(
            unescape(run.text or "")
            for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )

    def parse_column_number(address: str) -> int:
        letters = address.rstrip("0123456789").upper()
        return sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )

    def iter_sheet_cells(
        stream, shared_strings: list[str]
    ) -> Iterator[tuple[int, int, str, str, int]]:
        row_no = 0
        for _, row in ElementTree.iterparse(stream):
            if row.tag.rpartition("}")[2] != "row":
                continue
            namespace = row.tag[:-3]
            row_no, col_no = int(row.get("r", row_no + 1)), 0
            for cell in row.iter(namespace + "c"):
                col_no = parse_column_number(cell.get("r", "")) or col_no + 1
                cell_type = cell.get("t", "n")
                inline = cell.find(namespace + "is")
                raw = (
                    cell.findtext(namespace + "v")
                    if inline is None
                    else parse_rich_text(inline)
                )
                if raw or (raw == "" and cell_type in ("str", "inlineStr")):
                    value = (
                        shared_strings[int(raw)]
                        if cell_type == "s"
                        else unescape(raw) if cell_type == "str" else raw
                    )
                    yield row_no, col_no, cell_type, value, int(cell.get("s", 0))
            row.clear()

    def iter_workbook_cells(content: bytes) -> Iterator[tuple]:
        package = zipfile.ZipFile(io.BytesIO(content))
        rels = [
            rel.attrib
            for rel in ElementTree.fromstring(
                package.read("xl/_rels/workbook.xml.rels")
            )
        ]
        paths_by_id = {
            rel["Id"]: posixpath.normpath(posixpath.join("/xl", rel["Target"]))[1:]
            for rel in rels
        }
        paths_by_type = {
            rel["Type"].rpartition("/")[2]: paths_by_id[rel["Id"]] for rel in rels
        }
        strings_xml, styles_xml = (
            ElementTree.fromstring(
                package.read(paths_by_type[name])
                if name in paths_by_type
                else b"<none/>"
            )
            for name in ("sharedStrings", "styles")
        )
        shared_strings = [
            parse_rich_text(item) for item in strings_xml.findall("{*}si")
        ]
        format_codes = {
            int(f.attrib["numFmtId"]): f.get("formatCode")
            for f in styles_xml.findall("{*}numFmts/{*}numFmt")
        }
        format_ids = dict(
            enumerate(
                int(style.get("numFmtId", 0))
                for style in styles_xml.findall("{*}cellXfs/{*}xf")
            )
        )

        workbook = ElementTree.fromstring(package.read("xl/workbook.xml"))
        epoch_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.findall("{*}workbookPr")
        )
        for sheet_idx, sheet in enumerate(
            workbook.findall("{*}sheets/{*}sheet"), start=1
        ):
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            for *cell, style_idx in iter_sheet_cells(
                package.open(paths_by_id[rel_id]), shared_strings
            ):
                format_id = format_ids.get(style_idx, 0)
                yield sheet_idx, sheet.get("name"), *cell, format_id, format_codes.get(
                    format_id
                ), epoch_1904

    def to_arrow_chunks(cells: Iterator[tuple]) -> list[list[pa.Array]]:
        chunks = []
        while chunk := list(islice(cells, _CELLS_PER_BATCH)):
            chunks.append(
                [
                    pa.array(values, field.type)
                    for field, values in zip(_RAW_CELL_SCHEMA, zip(*chunk))
                ]
            )
        return chunks

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["file_bytes"]):
                # A corrupt file can raise any exception from any codec, even as late as the last cell.
                try:
                    chunks = to_arrow_chunks(
                        iter_workbook_cells(content.as_py() or b"")
                    )
                except Exception:
                    chunks = to_arrow_chunks(
                        iter([(0, None, 0, 0, UNREADABLE, None, None, None, None)])
                    )
                for columns in chunks:
                    passthrough_arrays = [
                        pa.repeat(batch[name][index], len(columns[0]))
                        for name in passthrough_cols
                    ]
                    yield pa.RecordBatch.from_arrays(
                        passthrough_arrays + columns,
                        passthrough_cols + _RAW_CELL_SCHEMA.names,
                    )

    return parse_batches
