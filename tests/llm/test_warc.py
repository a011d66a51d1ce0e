import gzip
import random
import re
import zlib
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

from hearthline.llm import corpus, queries
from hearthline.llm.captures import assemble_captures
from hearthline.llm.queries import warc_round_trip
from hearthline.llm.warc import read_warc, write_warc
from tests.llm.support import read_sample_rows, count_rows_by, with_conflicting_columns

# Synthetic pages, including one whose body looks like a WARC record and one whose URL attempts header injection.
EDGE_CASE_PAGES = [
    (9001, None, None),
    (9000, "", ""),
    (9002, "http://a.example/x y\r\nWARC-Type: forged", "é🙂\x00"),
    (9003, "http://b.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (9004, "http://b.example/", "é🙂\x00"),
    (9004, "http://b.example/", "é🙂\x00"),
    (None, "http://c.example/", "é🙂\x00"),
    (9005, "big", "x" * (17 << 20)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def record(record_type, record_id, block=b"", *concurrent_ids, more=""):
    content_type = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    concurrent_headers = "".join(
        f"warc-concurrent-to: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{concurrent_headers}{more}"
    return (
        f"{header}Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_resolves_revisit_records(spark, tmp_path, monkeypatch):
    sample = read_sample_rows("pages", "page_id", "url", "html")
    rows = [
        *sample,
        *EDGE_CASE_PAGES,
        *((5000 + i, f"http://copy.example/{i}", sample[7][2]) for i in range(300)),
    ]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = Counter()
    for page_id, _, html in set(rows):
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        payload = (html or "").encode()
        type_and_original = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_original,
            "GET",
            200,
        ] += 1
    assert (
        count_rows_by(warc_round_trip(spark, str(tmp_path)).drop("target_uri"))
        == expected
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    assert (
        count_rows_by(warc_round_trip(spark, str(tmp_path)).drop("target_uri"))
        == expected
    )


def test_round_trip_passes_payloads_through_capture_assembly(
    spark, tmp_path, monkeypatch, capsys
):
    assembled_dfs = []

    def spy_assemble_captures(records):
        assembled_dfs.append(assemble_captures(records))
        return assembled_dfs[0]

    monkeypatch.setattr(queries, "assemble_captures", spy_assemble_captures)
    make_pages_df(spark, [(1, "http://a.example/", "<p>é</p>")]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = warc_round_trip(spark, str(tmp_path))
    assert count_rows_by(assembled_dfs[0], "response.payload") == Counter(
        [("<p>é</p>".encode(),)]
    )
    assert count_rows_by(result_df, "page_id", "payload_bytes") == Counter([(1, 9)])
    # Spark prunes unused columns, so check the plan to confirm that the payload is read and shuffled.
    result_df.explain("formatted")
    assert re.search(r"partial_first\(payload#", capsys.readouterr().out)


def test_archives_are_size_bounded_and_content_addressed(spark, tmp_path):
    rng = random.Random(4)
    pages = make_pages_df(
        spark,
        [
            (page_id, "http://a.example/", rng.randbytes(5_000).hex())
            for page_id in range(12)
        ],
    )
    for output_dir in ("first", "again"):
        write_warc(
            pages.coalesce(1),
            f"{tmp_path}/{output_dir}",
            datetime(2026, 1, 2, tzinfo=UTC),
            bytes_per_file=16_000,
        )
    sizes = {path.name: path.stat().st_size for path in tmp_path.glob("first/*")}
    assert len(sizes) == 4 and max(sizes.values()) < 24_000
    assert {path.name for path in tmp_path.glob("again/*")} == set(sizes)
    assert read_warc(spark, f"{tmp_path}/first").count() == 36


def test_every_record_is_a_well_formed_gzip_member(spark, tmp_path):
    pages = make_pages_df(
        spark, [(page_id, "http://a.example/p?q#f", "<p>é</p>") for page_id in range(3)]
    ).coalesce(1)
    write_warc(
        pages,
        f"{tmp_path}/out",
        datetime(2026, 1, 2, tzinfo=UTC),
        min_revisit_bytes=10,
        captures_per_file=2,
    )
    members = []
    for archive in (archives := list(tmp_path.glob("out/*.warc.gz"))):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    type_counts = Counter(
        re.search(rb"WARC-Type: (\w+)", member)[1] for member in members
    )
    assert (len(archives), type_counts) == (
        2,
        {b"request": 3, b"response": 3, b"metadata": 3},
    )
    for member in members:
        header, block = member.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2026-01-02T00:00:00Z" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")
    assert b"GET /p?q HTTP/1.1\r\nHost: a.example\r\n" in members[0]


def test_resolves_record_links_in_both_directions_and_across_files(spark, tmp_path):
    # Synthetic archives, two of which are intentionally corrupt.
    http_response = (
        b"HTTP/1.1 404 Not Found\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\ngone"
    )
    (tmp_path / "one.warc").write_bytes(
        b"".join(
            [
                record("warcinfo", "info"),
                record("response", "r1", http_response),
                record("response", "r2", http_response, "q2"),
                record("metadata", "m1", b"via: here\r\n", "q1"),
                record("request", "q3", b"HEAD / HTTP/1.1", "lost"),
                record("revisit", "r4", more="WARC-Refers-To: <r1>\r\n"),
                record("response", "r1", http_response),
                record("revisit", "r5", more="WARC-Refers-To: <elsewhere>\r\n"),
                record("response", "cut", http_response)[:-9],
            ]
        )
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(
            b"".join(
                [
                    record("request", "q1", b"GET / HTTP/1.1", "r1"),
                    record("request", "q2", b"POST / HTTP/1.1"),
                    record("metadata", "m2", b"", "r2", "q2"),
                    record("metadata", "m2b", b"", "r2"),
                    record("metadata", "m3", b"", "q3"),
                    record("metadata", "m6"),
                    record("request", "q2", b"POST / HTTP/1.1"),
                ]
            )
        )
    )
    (tmp_path / "three.warc.gz").write_bytes(b"\x1f\x8bnot an archive")
    records = read_warc(spark, str(tmp_path))
    assert records.where("record_type = 'unreadable'").count() == 2
    rows = assemble_captures(records).collect()
    assert sorted(
        (
            row.capture_id,
            [request.method for request in row.requests],
            [meta.record_id for meta in row.metadata],
        )
        for row in rows
    ) == [
        ("<m6>", [], ["<m6>"]),
        ("<q3>", ["HEAD"], ["<m3>"]),
        ("<r1>", ["GET"], ["<m1>"]),
        ("<r2>", ["POST"], ["<m2>", "<m2b>"]),
        ("<r4>", [], []),
        ("<r5>", [], []),
    ]
    captures = {row.capture_id: row for row in rows}
    response = captures["<r1>"].response
    assert (response.status, response.payload) == (404, b"gone")
    assert response.headers == [("set-cookie", "a"), ("set-cookie", "b")]
    assert captures["<r4>"].original.metadata[0].fields == [("via", "here")]
    assert captures["<r5>"].original is None and captures["<q3>"].response is None


def test_streamed_read_matches_default_read(spark, tmp_path):
    # Synthetic archives: random payloads with many line terminators, and a truncated final record.
    rng = random.Random(3)
    payloads = [
        bytes(rng.choices(b"\r\n\r\n\xff\x00a", k=rng.randrange(20_000)))
        for _ in range(300)
    ]
    members = [
        record("response", record_id, b"HTTP/1.1 200 OK\r\n\r\n" + body)
        for record_id, body in enumerate(payloads)
    ]
    (tmp_path / "a crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(member, 1) for member in members)
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record("request", "q") + record("request", "r", b"GET")[:-5])
    )
    (tmp_path / "plain.warc").write_bytes(record("warcinfo", "info"))
    streamed_df = read_warc(spark, str(tmp_path), streamed=True)
    assert count_rows_by(streamed_df) == count_rows_by(read_warc(spark, str(tmp_path)))
    assert count_rows_by(streamed_df, "record_type", "payload") == Counter(
        [
            *(("response", body) for body in payloads),
            ("request", b""),
            ("unreadable", b""),
            ("warcinfo", b""),
        ]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert not count_rows_by(warc_round_trip(spark, str(tmp_path)))
