"""Write pages as WARC 1.1 archives and read records from arbitrary WARC archives."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    translate,
    try_to_timestamp,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from hearthline.filesystem import exists, make_directory, qualify_uri
from hearthline.llm.corpus import broadcast_if_small
from hearthline.llm.workers import BATCH_BYTES, map_partitions, group_consecutive_rows
from hearthline.runtime import materialize

UNREADABLE = "unreadable"
CAPTURES_PER_FILE = 10_000
BYTES_PER_FILE = 32 << 20
_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 8 << 10
# Matches optional leading whitespace, the version line, the header lines and the terminating blank line.
_RECORD_START = re.compile(rb"\s*+WARC/[^\n]*+\n((?:[ \t]*+\S[^\n]*+\n)*+)[ \t\r]*+\n")
_HEADER_CONTINUATION = re.compile(r"[ \t\r]*\n[ \t]+")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_COLUMNS = {
    "archive": "string",
    "record_no": "bigint",
    "record_type": "string",
    "record_id": "string",
    "concurrent_to": "array<string>",
    "refers_to": "string",
    "target_uri": "string",
    "date": "string",
    "declared_digest": "string",
    "head": "string",
    "payload": "binary",
    "payload_bytes": "bigint",
    "sha1": "string",
}


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    captures_per_file: int = CAPTURES_PER_FILE,
    bytes_per_file: int = BYTES_PER_FILE,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new directory of ``.warc.gz`` files, gzipped per record.

    Each page produces a request, a response and a metadata record that holds its id. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id stores the payload, and the others become
    revisit records that refer to it. Null ids sort last, and the URL breaks ties. A null ``html`` becomes an empty
    payload, a null or empty ``url`` becomes ``about:blank``, and other columns are ignored. Duplicate rows get the
    same record ids, so they count as one capture. Payloads are never truncated, and empty input produces a directory
    with no records.

    A file rolls over after the capture that brings it to ``captures_per_file`` or ``bytes_per_file``. Tasks write
    the files directly, so ``output_dir`` must be on a file system that PyArrow can access.
    """
    spark = pages.sparkSession
    captures = _add_capture_identifiers(pages)
    originals = materialize(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("min(struct(page_id IS NULL AS unnumbered, page_id, uri)) AS first"),
            count("*").alias("pages"),
        )
        .where("pages > 1")
        .selectExpr(
            "digest", "first.page_id AS original_id", "first.uri AS original_uri"
        )
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = captures.join(broadcast_if_small(originals), "digest", "left").select(
        _build_warc_records(date).alias("records")
    )
    _write_archives(records, output_dir, captures_per_file, bytes_per_file)


def read_warc(
    spark: SparkSession,
    input_dir: str,
    include_payloads: bool = True,
    streamed: bool = False,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir`` recursively, returning one row per record.

    ``head`` is the HTTP header, or the entire block of a metadata record, and ``payload`` is the remainder, as stored.
    ``payload_bytes`` and ``payload_digest`` are computed even if ``include_payloads`` is false and ``payload`` is null.
    A corrupt file yields the records before the corruption, followed by one row of type ``unreadable``.

    By default a task holds a whole compressed file in memory. For gigabyte-sized crawl files, set ``streamed`` to have
    Spark decompress ``.warc.gz`` files while reading, so that a task holds only a few records. The output is the same,
    except that corrupt gzip data is then handled by Spark and fails the job by default.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def to_columns(rows: list[tuple]) -> dict:
        return {
            field.name: pa.array(values, field.type)
            for field, values in zip(arrow_schema, zip(*rows))
        }

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive, parts in group_consecutive_rows(batches, "path"):
            segments = (
                segment.as_buffer() for part in parts for segment in part["content"]
            )
            path = archive.as_py()
            rows = []
            buffered_bytes = 0
            for record_no, (headers, block) in enumerate(_split_records(segments)):
                rows.append(
                    (path, record_no, *_parse_record(headers, block, include_payloads))
                )
                buffered_bytes += len(block) + 1_024
                if buffered_bytes >= BATCH_BYTES:
                    yield to_columns(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield to_columns(rows)

    def scan(file_format: str, pattern: str, **options: str) -> DataFrame:
        return spark.read.load(
            input_dir,
            file_format,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
            **options,
        )

    files = scan("binaryFile", "*.warc" if streamed else "*.{warc,warc.gz}").select(
        "_metadata.file_path", "content"
    )
    if streamed:
        decompressed = scan("text", "*.warc.gz", lineSep=2 * _CRLF)
        files = files.union(
            decompressed.select("_metadata.file_path", col("value").cast("binary"))
        )
    records = map_partitions(files.toDF("path", "content"), parse_archives, schema)
    derived_columns = {
        "date": try_to_timestamp("date"),
        "payload_digest": _hex_to_base32(col("sha1")),
    }
    return records.withColumns(derived_columns).drop("sha1")


def _add_capture_identifiers(pages: DataFrame) -> DataFrame:
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    # A URI must not contain whitespace or control characters, which would terminate its header.
    uri = regexp_replace(
        replace(col("url").cast("string"), lit(" "), lit("%20")), r"\p{Cntrl}", ""
    )
    return pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(uri, lit("")), lit("about:blank")).alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )


def _build_warc_records(date: str) -> Column:
    """Build a page's request, response (or revisit) and metadata records, linked by ``WARC-Concurrent-To``."""

    def build_record_id(
        role: str, page_id: str = "page_id", uri: str = "uri"
    ) -> Column:
        id_hash = md5(concat_ws(" ", lit(role), "digest", uri, page_id))
        return regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_record(
        warc_type: str,
        role: str,
        content_type: str,
        block: Column,
        headers: dict[str, Column],
    ) -> Column:
        fields = {
            "WARC-Type": lit(warc_type),
            "WARC-Record-ID": build_record_id(role),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("uri"),
            **headers,
            "Content-Type": lit(content_type),
            "Content-Length": octet_length(block).cast("string"),
        }
        lines = [
            concat(lit(f"{name}: "), value, lit(_CRLF))
            for name, value in fields.items()
        ]
        warc_header = concat(lit(f"WARC/1.1{_CRLF}"), *lines, lit(_CRLF))
        return concat(
            warc_header.cast("binary"), block.cast("binary"), lit(_BLANK_LINE)
        )

    uri_pattern = r"^[^/]*//(?:[^/?#@]*@)?([^/?#]*)/?([^#]*)"
    request = concat(
        lit("GET /"),
        regexp_extract("uri", uri_pattern, 2),
        lit(f" HTTP/1.1{_CRLF}Host: "),
        regexp_extract("uri", uri_pattern, 1),
        lit(2 * _CRLF),
    )
    http_header = concat(
        lit(
            f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "
        ),
        length("payload").cast("string"),
        lit(2 * _CRLF),
    ).cast("binary")
    metadata = coalesce(
        concat(lit("page-id: "), col("page_id").cast("string"), lit(_CRLF)), lit("")
    )

    concurrent_to = {"WARC-Concurrent-To": build_record_id("response")}
    digest = {
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("digest")))
    }
    revisit_headers = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id("response", "original_id", "original_uri"),
        "WARC-Refers-To-Target-URI": col("original_uri"),
        "WARC-Refers-To-Date": lit(date),
    }
    is_revisit = expr(
        "original_uri IS NOT NULL AND NOT (original_id <=> page_id AND original_uri = uri)"
    )
    response_type = "application/http; msgtype=response"
    return array(
        build_record(
            "request",
            "request",
            "application/http; msgtype=request",
            request,
            concurrent_to,
        ),
        when(
            is_revisit,
            build_record(
                "revisit",
                "response",
                response_type,
                http_header,
                digest | revisit_headers,
            ),
        ).otherwise(
            build_record(
                "response",
                "response",
                response_type,
                concat(http_header, "payload"),
                digest,
            )
        ),
        build_record(
            "metadata", "metadata", "application/warc-fields", metadata, concurrent_to
        ),
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32 (A-Z, 2-7), mapping every ten hex digits to eight characters."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _write_archives(
    captures: DataFrame, output_dir: str, max_captures: int, max_bytes: int
) -> None:
    """Gzip the ``records`` of each capture and write them to per-task files.

    Each file is written to a temporary path and, once complete, renamed using a digest of its contents. A retried task
    therefore overwrites its files, or at worst adds duplicate records, which count once; it never loses records.
    """
    spark = captures.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} is no new folder")
    make_directory(spark, output_dir)
    uri = qualify_uri(spark, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, root = FileSystem.from_uri(uri)
        compressed_captures = (
            b"".join(
                zlib.compress(record, level=1, wbits=_GZIP_WBITS) for record in records
            )
            for batch in batches
            for records in batch["records"].to_pylist()
        )
        for first_capture in compressed_captures:
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            digest = sha1()
            with fs.open_output_stream(temp_path) as stream:
                for capture in chain(
                    [first_capture], islice(compressed_captures, max_captures - 1)
                ):
                    stream.write(capture)
                    digest.update(capture)
                    if stream.tell() >= max_bytes:
                        break
            file_name = f"part-{TaskContext.get().partitionId():05d}-{digest.hexdigest()}.warc.gz"
            fs.move(temp_path, f"{root}/{file_name}")
            yield {"name": [file_name]}

    map_partitions(captures, write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _iter_decompressed_chunks(segments: Iterator[pa.Buffer]) -> Iterator[bytes]:
    """Yield a file in small chunks, decompressed if gzipped. ``segments`` is the file whole or split on blank lines."""
    first_segment = next(segments)
    rejoined = chain(
        [first_segment],
        (part for segment in segments for part in (_BLANK_LINE, segment)),
    )
    chunks = (
        bytes(part[pos : pos + _CHUNK_BYTES])
        for part in rejoined
        for pos in range(0, len(part), _CHUNK_BYTES)
    )
    if bytes(first_segment[: len(_GZIP_MAGIC)]) != _GZIP_MAGIC:
        yield from chunks
        return
    decompressor = None
    for chunk in chunks:
        # Gzip members may be zero-padded.
        while chunk := chunk if decompressor else chunk.lstrip(b"\0"):
            decompressor = decompressor or zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise EOFError("the archive is cut off")


def _split_records(
    segments: Iterator[pa.Buffer],
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield each record's headers, as (lowercase name, value) pairs, and its content block."""
    chunks = _iter_decompressed_chunks(segments)
    buffer = bytearray()
    try:
        for chunk in chunks:
            buffer += chunk
            while header_match := _RECORD_START.match(buffer):
                headers, block_start = (
                    _parse_headers(header_match[1].decode(errors="replace")),
                    header_match.end(),
                )
                block_end = block_start + int(dict(headers)["content-length"])
                while (
                    len(buffer) < block_end
                    and (next_chunk := next(chunks, None)) is not None
                ):
                    buffer += next_chunk
                if not block_start <= block_end <= len(buffer):
                    raise EOFError("the record is cut off")
                yield headers, bytes(buffer[block_start:block_end])
                del buffer[:block_end]
            if not b"WARC/".startswith(buffer.lstrip()[:5]):
                raise ValueError("no record starts here")
        if buffer.strip():
            raise EOFError("the header is cut off")
    except (EOFError, LookupError, ValueError, zlib.error) as error:
        yield [("warc-type", UNREADABLE)], repr(error).encode()


def _parse_headers(lines: str) -> list[tuple[str, str]]:
    if "\n " in lines or "\n\t" in lines:
        lines = _HEADER_CONTINUATION.sub(" ", lines)
    return [
        (name.lower(), value.strip())
        for name, value in [line.split(":", 1) for line in lines.split("\n")[:-1]]
    ]


def _parse_record(
    headers: list[tuple[str, str]], block: bytes, include_payload: bool
) -> tuple:
    fields = dict(reversed(headers))
    concurrent_to = [value for name, value in headers if name == "warc-concurrent-to"]
    warc_type = fields.get("warc-type", "").lower()
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, _, payload = block.partition(_BLANK_LINE)
    else:
        head, payload = (
            (block, b"")
            if warc_type in ("metadata", "warcinfo", UNREADABLE)
            else (b"", block)
        )
    return (
        warc_type,
        fields.get("warc-record-id"),
        concurrent_to,
        fields.get("warc-refers-to"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-payload-digest"),
        head.decode(errors="replace"),
        payload if include_payload else None,
        len(payload),
        sha1(payload).hexdigest(),
    )
