"""Tests for XLSX parsing and the daily job built on it. All corrupt files used here are synthetic."""

import hashlib
import io
import random
import zipfile
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

from hearthline.feeds import charge
from hearthline.plans import inbox
from hearthline.sinks.audit import summarize_load_events, read_audit_log
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.folders import read_workbook_folder
from hearthline.sources.xlsx import scan_workbooks
from tests.models import runs
from tests.models.sheets import workbooks
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES_XML = f"""<styleSheet {SPREADSHEET_XMLNS}><numFmts>
    <numFmt numFmtId="164" formatCode="[$-409]D/M/YY"/><numFmt numFmtId="165" formatCode="[Red]0.0&quot; dry&quot;\\h"/>
    </numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>
    <xf/><xf numFmtId="22"/><xf numFmtId="21"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""
SHARED_STRINGS_XML = f"""<sst {SPREADSHEET_XMLNS}><si><r><t>Hopper</t></r><r><t xml:space="preserve"> log </t></r>
    <rPh><t>reading aid</t></rPh></si></sst>"""


def xlsx(
    sheets: dict[str, str], epoch_1904: bool = False, method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an XLSX file from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    sheet_ids = {name: len(sheets) - index for index, name in enumerate(sheets)}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="s{n}"/>'
        for name, n in sheet_ids.items()
    )
    relationships = {
        f"s{n}": ("worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in sheet_ids.values()
    }
    relationships |= {
        kind: (kind, f"{kind}.xml") for kind in ("styles", "sharedStrings")
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(epoch_1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            "<Relationships>%s</Relationships>"
            % "".join(
                f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
                for rel_id, (kind, target) in relationships.items()
            ),
        )
        archive.writestr("xl/styles.xml", STYLES_XML)
        archive.writestr("xl/sharedStrings.xml", SHARED_STRINGS_XML)
        for name, n in sheet_ids.items():
            archive.writestr(
                f"xl/worksheets/sheet{n}.xml",
                f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheets[name]}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def inline(text: str, position: str = "") -> str:
    return f'<c {position} t="inlineStr"><is><t>{escape(text)}</t></is></c>'


def cell_xml(cell) -> str:
    high, low = divmod(cell.col_no - 1, 26)
    position = f'r="{chr(64 + high) * bool(high)}{chr(65 + low)}{cell.row_no}"'
    if cell.kind == "text":
        return inline(cell.txt, position)
    timestamp = (
        datetime.fromisoformat(f"1899-12-30 {cell.txt}")
        if cell.kind == "time"
        else cell.ts
    )
    serial = timestamp and (timestamp - datetime(1899, 12, 30)) / timedelta(days=1)
    attribute, value = {
        "number": ("", cell.num),
        "datetime": ('s="1"', serial),
        "time": ('s="2"', serial),
        "bool": ('t="b"', int(cell.txt == "TRUE")),
        "error": ('t="e"', cell.txt),
    }[cell.kind]
    return f"<c {position} {attribute}><v>{value}</v></c>"


def make_upload(upload_id, file_name, content, **overrides):
    return (
        dict(upload_id=upload_id, site_id=1, file_name=file_name, file_bytes=content)
        | overrides
    )


def has_value(cell):
    return (cell.txt, cell.num, cell.ts) != (None, None, None)


def build_xlsx_from_sheets(sheets) -> bytes:
    def build_rows_xml(grid):
        return "".join(
            f'<row r="{row_no}">{"".join(map(cell_xml, filter(has_value, grid[row_no].values())))}</row>'
            for row_no in grid
        )

    return xlsx({name: build_rows_xml(grid) for _, name, grid in sheets})


def test_xlsx_round_trip_preserves_cells(spark, messy, tmp_path):
    uploads = [
        make_upload(
            workbook.file_id,
            "a.xlsx",
            build_xlsx_from_sheets(sheets),
            site_id=workbook.site_id,
        )
        for workbook, sheets in workbooks(messy)
    ]
    cells_df = inbox.workbook_scan(spark, write_tables(tmp_path, inbox_files=uploads))
    assert_same_rows(
        cells_df.withColumnRenamed("upload_id", "file_id"),
        map(vars, filter(has_value, messy.sheet_cells)),
    )


def test_scan_handles_formats_formulas_epochs_and_corrupt_files(spark, tmp_path):
    row_xml = """<row><c t="s"><v>0</v></c><c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v> x</v></c><c s="1"/>
        <c s="3"><v>1.9999999</v></c><c s="4"><v>7.5</v></c><c s="2"><v>1.5</v></c><c s="1"><v>1e30</v></c></row>"""
    date_row_xml = (
        '<row r="3"><c r="AA3" s="1"><v>59</v></c><c s="1"><v>61</v></c></row>'
    )
    valid_xlsx = xlsx({"Empty": "", "Log": row_xml}, epoch_1904=True)
    uploads = [
        make_upload(1, "../odd: name #1.XLSM", valid_xlsx),
        make_upload(2, "old.xlsx", xlsx({"Dates": date_row_xml})),
        make_upload(3, "cut.xlsx", valid_xlsx[:200]),
        make_upload(4, "empty.xlsx", b""),
        make_upload(5, "binary.xls", b"\xd0\xcf\x11\xe0"),
        make_upload(6, "half.xlsx", xlsx({"Good": row_xml, "Bad": "<row>"})),
        make_upload(7, "~$a.xlsx", valid_xlsx),
        make_upload(8, "a.zip", valid_xlsx),
    ]
    cells_df = inbox.workbook_scan(
        spark, write_tables(tmp_path, inbox_files=uploads), str(tmp_path / "with space")
    )
    assert collect_sorted_tuples(
        cells_df,
        "upload_id",
        "sheet_idx",
        "row_no",
        "col_no",
        "kind",
        "txt",
        "num",
        "ts",
    ) == [
        (1, 2, 1, 1, "text", "Hopper log ", None, None),
        (1, 2, 1, 2, "number", None, 2.0, None),
        (1, 2, 1, 3, "text", " x", None, None),
        (1, 2, 1, 5, "datetime", None, None, datetime(1904, 1, 3)),
        (1, 2, 1, 6, "number", None, 7.5, None),
        (1, 2, 1, 7, "time", "12:00:00", None, None),
        (1, 2, 1, 8, "number", None, 1e30, None),
        (2, 1, 3, 27, "datetime", None, None, datetime(1900, 2, 28)),
        (2, 1, 3, 28, "datetime", None, None, datetime(1900, 3, 1)),
        *(
            (upload_id, 0, 0, 0, "unreadable", None, None, None)
            for upload_id in (3, 4, 5, 6)
        ),
    ]


def test_folder_scan_is_recursive_and_skips_non_workbook_files(spark, tmp_path):
    (tmp_path / "lab").mkdir()
    for name in ("lab/a 5%.XLSX", "lab/~$a.xlsx", "b.xlsx.part", "notes.txt"):
        (tmp_path / name).write_bytes(xlsx({"Log": f"<row>{inline('x')}</row>"}))
    (tmp_path / "lab/not saved.xlsx").touch()
    assert collect_sorted_tuples(
        scan_workbooks(read_workbook_folder(spark, str(tmp_path))),
        "file_name",
        "kind",
        "txt",
    ) == [
        ("a 5%.XLSX", "text", "x"),
        ("not saved.xlsx", "unreadable", None),
    ]


def test_daily_run_returns_one_audited_status_per_site_and_day(spark, tmp_path):
    def build_charge_log(*rows):
        return xlsx(
            {
                "Shift": "".join(
                    f"<row>{''.join(map(inline, row))}</row>" for row in rows
                )
            }
        )

    header = ["DATETIME", "HOPPER_1_ACT"]
    valid_log = build_charge_log(
        header,
        ["4/1/2026 8:00", "1"],
        ["4/1/2026 8:00", "1500"],
        ["4/1/2026 9:00", "500"],
        ["4/2/2026 0:00", "9"],
    )
    uploads = [
        make_upload(1, "charge_log_1_4_2026.XLSX", valid_log, mtime=5),
        make_upload(2, "CHARGE_LOG_1_4_2026.xlsx", b"older"),
        make_upload(3, "CHARGE_LOG_2_4_2026.xlsx", valid_log),
        make_upload(4, "CHARGE_LOG_2_4_2026.xlsx", b"", mtime=0),
        make_upload(5, "CHARGE_LOG_3_4_2026.xlsx", build_charge_log()),
        make_upload(6, "CHARGE_LOG_1_4_2026.xlsx", valid_log, site_id=2),
        make_upload(7, "CHARGE_LOG_04_4_2026.xlsx", valid_log),
        make_upload(8, "CHARGE_LOG_31_4_2026.xlsx", valid_log),
    ]
    history = [
        dict(
            snapshot_id=1, site_id=1, date_time=datetime(2026, 1, 1), hopper_01="ore_1"
        )
    ]
    data_dir = write_tables(
        tmp_path / "data", inbox_files=uploads, hopper_history=history
    )
    output_dir = str(tmp_path / "out")
    checksums = {
        row["upload_id"]: hashlib.sha256(row["file_bytes"]).hexdigest()
        for row in uploads
    }
    for _ in range(2):
        assert collect_sorted_tuples(
            inbox.daily_charge_run(spark, data_dir, output_dir)
        ) == [
            (1, date(2026, 4, 1), 1, "succeeded", 2, 2.0, checksums[1]),
            (1, date(2026, 4, 2), 4, "unreadable", 0, 0.0, checksums[4]),
            (1, date(2026, 4, 3), 5, "no_header", 0, 0.0, checksums[5]),
            (2, date(2026, 4, 1), 6, "no_snapshot", 0, 0.0, checksums[6]),
        ]
    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted_tuples(
        warehouse.target_table("edge", charge.CHARGE_TABLE).read(), "ore_1_mt"
    ) == [(0.5,), (1.5,)]
    succeeded_df = summarize_load_events(read_audit_log(warehouse)).where(
        "status = 'succeeded'"
    )
    assert (
        collect_sorted_tuples(succeeded_df, "file_sha256", "row_count")
        == [(checksums[1], 2)] * 4
    )


def test_scan_handles_max_date_in_both_epochs_and_escaped_characters(spark, tmp_path):
    def build_boundary_row(max_serial):
        return f'<row><c s="1"><v>{max_serial}</v></c><c s="1"><v>{max_serial + 1}</v></c></row>'

    escaped_row = f"<row>{inline('Physical_x000D_ Stock')}{inline('_x005F_x000D_ _xD83D__xDE42_ _x12_')}</row>"
    contents = (
        xlsx({"A": build_boundary_row(2958465)}),
        xlsx({"A": build_boundary_row(2957003)}, epoch_1904=True),
        xlsx({"A": escaped_row}),
    )
    data_dir = write_tables(
        tmp_path,
        inbox_files=[
            make_upload(n, "a.xlsx", content) for n, content in enumerate(contents)
        ],
    )
    assert collect_sorted_tuples(
        inbox.workbook_scan(spark, data_dir), "kind", "txt", "ts"
    ) == [
        *[("datetime", None, datetime(9999, 12, 31))] * 2,
        *[("number", None, None)] * 2,
        ("text", "Physical\r Stock", None),
        ("text", "_x000D_ \N{SLIGHTLY SMILING FACE} _x12_", None),
    ]


def test_scan_tolerates_random_corruption_for_all_compression_methods(spark, tmp_path):
    rng, uploads = random.Random(0), []
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ) * 40:
        content = bytearray(xlsx({"Log": f"<row>{inline('x')}</row>"}, method=method))
        content[rng.randrange(len(content))] ^= rng.randrange(1, 256)
        uploads.append(make_upload(len(uploads), "damaged.xlsx", bytes(content)))
    results = collect_sorted_tuples(
        inbox.workbook_scan(spark, write_tables(tmp_path, inbox_files=uploads)),
        "upload_id",
        "kind",
    )
    assert [upload_id for upload_id, _ in results] == list(range(len(uploads)))
    assert {kind for _, kind in results} == {"text", "unreadable"}
