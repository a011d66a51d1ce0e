"""Queries that run each corpus operator on a data directory's full tables and summarize each document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from hearthline.llm.bpe import decode_tokens, encode_texts
from hearthline.llm.captures import assemble_captures, get_metadata_field
from hearthline.llm.collocations import (
    get_top_collocations,
    build_phrase_graph,
    score_collocations,
)
from hearthline.llm.corpus import read_table
from hearthline.llm.decontamination import find_contamination
from hearthline.llm.exact_dedup import DigestIndex, deduplicate
from hearthline.llm.language import identify_languages, train_language_model
from hearthline.llm.licenses import scan_licenses
from hearthline.llm.line_dedup import remove_repeated_runs
from hearthline.llm.packing import tokenize_into_pieces, pack_pieces
from hearthline.llm.periodic_runs import find_periodic_runs, most_repeated_run
from hearthline.llm.quality import score_quality, train_quality_model
from hearthline.llm.simhash import near_duplicate_groups
from hearthline.llm.token_counts import count_tokens
from hearthline.llm.vocabulary import read_tokenizer_definition
from hearthline.llm.warc import read_warc, write_warc
from hearthline.runtime import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
END_OF_DOCUMENT_ID = 1
PHRASES_PER_LANGUAGE = 2_000


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word positions of the three base license names."""

    def concat_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_detections = F.filter("detections", lambda detection: detection["is_base"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        concat_labels(base_detections["label"]).alias("base_labels"),
        concat_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
        concat_labels(col("licenses")).alias("standing_labels"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occurred earlier in the corpus from each document's text."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap with benchmark items, and flag contaminated documents."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "n_near_hit",
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Select the document to keep for each distinct text. With ``index_dir``, also deduplicate against earlier runs."""
    with DigestIndex(spark, index_dir or new_scratch_path(spark)) as index:
        return deduplicate(read_table(spark, data_dir, "documents"), index, commits=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on weak labels from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document to token ids and decode them back to text.

    Returns ``doc_id``, ``n_tokens``, SHA-256 digests of the ids (32-bit little-endian) and of the decoded text, and
    ``token_ids``.
    """
    definition = read_tokenizer_definition(WORD_TOKENIZER, tokenizer_dir)
    return decode_tokens(encode_texts(docs, definition), definition).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training to measure accuracy.

    Rows with a null id are excluded from both the training and holdout sets.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 4 = 2")
    return identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    ).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory ``out_dir``, read them back, and summarize each page's capture."""
    warc_dir = out_dir or new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return assemble_captures(read_warc(spark, warc_dir)).select(
        get_metadata_field(col("metadata"), "page-id").cast("bigint").alias("page_id"),
        coalesce("original.payload_bytes", octet_length("response.payload")).alias(
            "payload_bytes"
        ),
        coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        get_metadata_field(col("original.metadata"), "page-id")
        .cast("bigint")
        .alias("refers_to"),
        "target_uri",
        get("requests.method", 0).alias("request_method"),
        "response.status",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and in byte-level tokens, and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        read_tokenizer_definition(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_whole",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    definition = read_tokenizer_definition(WORD_TOKENIZER, tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), definition, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("packed_ids")).drop("packed_ids")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two- and three-word collocations per language: phrases whose words least often occur apart."""
    scored_df = score_collocations(
        build_phrase_graph(read_table(spark, data_dir, "documents"))
    )
    return get_top_collocations(scored_df, PHRASES_PER_LANGUAGE).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    return describe_periodic_runs(read_table(spark, data_dir, "documents"))


def describe_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_runs``, the most repeated run, and SHA-256 digests of the run list and collapsed text."""
    run_lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        find_periodic_runs(docs)
        .withColumn("best", most_repeated_run(col("runs")))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.start",
            "best.length",
            "best.period",
            "1000 * best.length div best.period AS exponent_milli",
            f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )
