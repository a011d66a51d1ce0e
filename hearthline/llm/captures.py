"""Assemble WARC records into captures: one nested row per response, with its requests and metadata.

Crawlers differ in the direction of their ``WARC-Concurrent-To`` references, and one capture's records may span
several files. Links are therefore resolved in both directions, joining on record IDs only. The archives are scanned
twice, first for headers and then for payloads, so payloads are never materialized and are shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from hearthline.llm.corpus import broadcast_if_small
from hearthline.runtime import materialize, materialize_result

_RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture among the ``records`` of :func:`hearthline.llm.warc.read_warc`.

    A request belongs to the response that it names or that names it. Metadata belongs to the response to which it
    is linked, directly or through the request. With several such responses the least id wins. The columns are

    - ``capture_id``, ``target_uri`` and ``date``;
    - ``response``: the response, revisit or resource record, with its status, headers and payload;
    - ``requests`` and ``metadata``: the linked records by id, the latter with their ``fields``;
    - ``original``: for a revisit, the id, payload size, digest and metadata of the response that it refers to.

    A request or metadata record without a response is a capture whose ``response`` is null. Records with the same
    id count once, and one without an id is known by its file and number. Other types of record are left out.
    """
    record_id = coalesce("record_id", concat_ws("#", "archive", "record_no"))
    records = records.withColumns({"record_id": record_id, "capture_id": record_id})
    linked = materialize_result(
        records.sparkSession,
        lambda: _link_records(materialize(records.drop("payload"))),
    )
    related_records = linked.where("referred IS NULL").drop("referred", "original")
    originals = broadcast_if_small(
        materialize(linked.where("referred IS NOT NULL").select("referred", "original"))
    )
    captures = (
        records.where(col("record_type").isin(*_RESPONSE_TYPES))
        .dropDuplicates(["capture_id"])
        .join(related_records, "capture_id", "full")
        .join(originals, _salted_reference_key() == col("referred"), "left")
    )
    response = struct(
        "record_id",
        "record_type",
        regexp_extract("head", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        _fields(col("head")).alias("headers"),
        "payload",
        "payload_bytes",
        "payload_digest",
        "declared_digest",
        "refers_to",
    )
    return captures.select(
        "capture_id",
        coalesce("target_uri", "asked_uri").alias("target_uri"),
        coalesce("date", "asked_at").alias("date"),
        when(col("record_id").isNotNull(), response).alias("response"),
        coalesce(transform("requests", _build_request_struct), array()).alias(
            "requests"
        ),
        _metadata("notes").alias("metadata"),
        "original",
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of a field in a capture's ``metadata``, or null if absent. ``name`` must be lowercase."""
    return get(
        F.filter(flatten(metadata["fields"]), lambda field: field["name"] == name), 0
    )["value"]


def _link_records(headers: DataFrame) -> DataFrame:
    """Return each capture's ``requests`` and ``notes`` (metadata), unioned with :func:`_resolve_revisit_originals`."""
    responses = headers.where(col("record_type").isin(*_RESPONSE_TYPES))
    requests = materialize(
        _assign_capture_ids(headers.where("record_type = 'request'"), responses)
    )
    metadata = _assign_capture_ids(
        headers.where("record_type = 'metadata'"),
        responses.select(*requests.columns).union(requests),
    )

    def collect_records(record_type: str) -> Column:
        return expr(
            f"sort_array(collect_list(struct(record_id, head)) FILTER (WHERE record_type = '{record_type}'))"
        )

    related_records = materialize(
        requests.union(metadata)
        .groupBy("capture_id")
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("notes"),
            F.min("target_uri").alias("asked_uri"),
            F.min("date").alias("asked_at"),
        )
    )
    return related_records.unionByName(
        _resolve_revisit_originals(responses, related_records), allowMissingColumns=True
    )


def _assign_capture_ids(unassigned: DataFrame, assigned: DataFrame) -> DataFrame:
    """Deduplicate ``unassigned`` and give each record the ``capture_id`` of a linked ``assigned`` record, or its own ID."""
    linked_ids = explode(
        array_distinct(array_append("concurrent_to", col("record_id")))
    ).alias("linked_id")
    # Map each ID to its own record's capture if that is assigned, otherwise to the lowest capture ID referencing it.
    capture_lookup = (
        assigned.select("capture_id", "record_id", linked_ids)
        .groupBy("linked_id")
        .agg(
            expr(
                "min(struct(record_id != linked_id, capture_id)).capture_id AS capture_id"
            )
        )
    )
    details = struct("record_type", "concurrent_to", "target_uri", "date", "head")
    candidates = (
        unassigned.select("record_id", linked_ids)
        .join(capture_lookup, "linked_id")
        .drop("linked_id")
    )
    return (
        unassigned.select("record_id", details.alias("details"))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            coalesce(F.min("capture_id"), "record_id").alias("capture_id"),
            F.min("details").alias("details"),
        )
        .select("capture_id", "record_id", "details.*")
    )


def _resolve_revisit_originals(
    responses: DataFrame, related_records: DataFrame
) -> DataFrame:
    """Look up the ``original`` response for each distinct :func:`_salted_reference_key` among the revisit records."""
    revisit_keys = (
        responses.where("record_type = 'revisit'")
        .select(_salted_reference_key().alias("referred"))
        .distinct()
    )
    original = struct(
        "capture_id",
        "payload_bytes",
        "payload_digest",
        _metadata("notes").alias("metadata"),
    )
    return (
        revisit_keys.withColumn("capture_id", col("referred.refers_to"))
        .join(responses.where("record_type != 'revisit'"), "capture_id")
        .join(related_records, "capture_id", "left")
        .groupBy("referred")
        .agg(F.min(original).alias("original"))
    )


def _salted_reference_key() -> Column:
    """Return ``refers_to`` as a salted join key to avoid skew, since a third of a crawl may revisit one error page.

    Responses with a null ``refers_to`` are salted with the full hash of their ID, so nulls do not cause skew either.
    """
    salt = F.hash("capture_id")
    return struct(
        "refers_to",
        when(col("refers_to").isNull(), salt).otherwise(salt % 128).alias("salt"),
    )


def _build_request_struct(record: Column) -> Column:
    method = regexp_extract(record["head"], r"^(\S+) ", 1)
    return struct(
        record["record_id"].alias("record_id"),
        method.alias("method"),
        _fields(record["head"]).alias("headers"),
    )


def _metadata(column_name: str) -> Column:
    def parse_record(record: Column) -> Column:
        return struct(
            record["record_id"].alias("record_id"),
            _fields(record["head"]).alias("fields"),
        )

    return coalesce(transform(column_name, parse_record), array())


def _fields(header: Column) -> Column:
    """Parse a header's ``name: value`` lines into an ordered array of structs. Names are lowercased and may repeat."""

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            lower(name).alias("name"),
            trim(substr(line, length(name) + 2)).alias("value"),
        )

    return transform(
        regexp_extract_all(header, lit(r"(?md)^[^\s:]+:[^\r\n]*"), 0), parse_field
    )
