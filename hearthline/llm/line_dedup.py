"""Deduplication of repeated runs of lines, using a suffix array over line ids.

A unique line cannot be part of a repeat, so it ends a *span* of duplicated lines and is not indexed. Identical spans
are indexed only once. The data to sort is therefore small relative to the corpus, and does not grow when a line or
document has millions of copies.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from hearthline.llm.corpus import broadcast_if_small, document_key
from hearthline.llm.suffixes import (
    add_ordered_ids,
    longest_previous_factors,
    build_suffix_array,
)
from hearthline.runtime import materialize, materialize_result

MIN_LINES = 1
# Shorter runs, such as "Yes." or a closing brace, recur by chance.
MIN_CHARS = 50
# In scripts written without spaces, every two characters count as one word.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
_WORD_PATTERN = (
    rf"(?U)[{_UNSPACED_SCRIPTS}]{{1,2}}|[\p{{L}}\p{{N}}][^\s{_UNSPACED_SCRIPTS}]*"
)
_TRIM_CHARS = " \t\r"


class BoilerplateRule(NamedTuple):
    """Thresholds for classifying a line as boilerplate.

    The line must have at least ``words`` words, and appear in at least ``docs`` documents and at least a ``share``
    fraction of all documents.
    """

    words: int
    docs: int
    share: float


# Lines with fewer words repeat by chance more often, so they need higher thresholds.
BOILERPLATE_RULES = (
    BoilerplateRule(1, 50, 0.01),
    BoilerplateRule(2, 20, 0.001),
    BoilerplateRule(3, 5, 0.00001),
)


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    boilerplate: Sequence[BoilerplateRule] = BOILERPLATE_RULES,
) -> DataFrame:
    """Return the sorted ``runs`` of duplicate lines (``start``, exclusive ``end``) for each ``doc_key`` that has any.

    Lines are split on ``\\n``, indexed from 0, and compared after trimming spaces, tabs and carriage returns.
    A run is a duplicate if the same lines also start earlier, either in a document with a smaller id or in the same
    document. It is reported if it is maximal and has at least ``min_lines`` lines, and either ``min_chars``
    characters or a line that matches a ``boilerplate`` rule. A word must contain a letter or digit, so blank and
    punctuation-only lines never match. Runs may overlap, and never include the first occurrence of a line.
    """
    is_long_enough = expr(f"end - start >= {min_lines} AND chars >= {min_chars}")

    def build_runs_by_document() -> DataFrame:
        spans_df = materialize(
            _find_duplicate_spans(docs, min_chars, boilerplate).where(is_long_enough)
        )
        distinct_spans_df = spans_df.groupBy("symbols", "widths").agg(
            F.min(struct("doc_key", "start")).alias("origin")
        )
        first_spans_df = add_ordered_ids(
            distinct_spans_df.select("symbols", "widths", "origin.*"),
            "sequence",
            "doc_key",
            "start",
        )
        full_duplicates_df = spans_df.join(
            first_spans_df, ["doc_key", "start"], "left_anti"
        )
        partial_duplicates_df = _find_maximal_repeats(first_spans_df).where(
            is_long_enough
        )
        return (
            full_duplicates_df.unionByName(
                partial_duplicates_df, allowMissingColumns=True
            )
            .groupBy("doc_key")
            .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
        )

    return materialize_result(docs.sparkSession, build_runs_by_document)


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    boilerplate: Sequence[BoilerplateRule] = BOILERPLATE_RULES,
) -> DataFrame:
    """Remove the lines reported by :func:`find_repeated_runs` from every row's text.

    Returns ``doc_id``, the new ``text``, ``n_lines`` (before removal), ``n_removed`` and ``removed_runs``.

    The remaining lines are unchanged. A null text stays null and has no lines; a text with all lines removed becomes
    empty. Null ids sort last, and a hash of the text breaks ties between equal ids. Rows with the same id and text
    count as one document and get identical results. There is no length limit on texts, lines or runs. Other columns
    are ignored, and empty input gives empty output.
    """
    return _remove_run_lines(
        docs, find_repeated_runs(docs, min_lines, min_chars, boilerplate)
    ).selectExpr(
        "row.doc_id",
        "text",
        "n_lines",
        "coalesce(n_lines - array_size(kept), 0) AS n_removed",
        "coalesce(runs, array()) AS removed_runs",
    )


def deduplicate_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    boilerplate: Sequence[BoilerplateRule] = BOILERPLATE_RULES,
) -> DataFrame:
    """Return ``docs`` with all its columns and with ``text`` deduplicated as in :func:`remove_repeated_runs`.

    Documents reduced to whitespace are dropped. If there is an ``n_chars`` column, it is recomputed for modified texts.
    """
    deduped_df = _remove_run_lines(
        docs, find_repeated_runs(docs, min_lines, min_chars, boilerplate)
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("runs").isNull()
    retained_df = deduped_df.where(
        is_unchanged | (btrim(col("text"), lit(_TRIM_CHARS + "\n")) != "")
    )
    return retained_df.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _find_duplicate_spans(
    docs: DataFrame, min_chars: int, rules: Sequence[BoilerplateRule]
) -> DataFrame:
    """Return the contiguous spans of lines that occur more than once, with their line ids as ``symbols``.

    A short boilerplate line is given a width of ``min_chars``, so any run containing it meets the character threshold.
    """
    trimmed_line = btrim(col("line"), lit(_TRIM_CHARS))
    word_count_if_short = when(
        length(trimmed_line) < min_chars, regexp_count(trimmed_line, lit(_WORD_PATTERN))
    )
    lines_df = materialize(
        docs.select(document_key(docs).alias("doc_key"), "text")
        .select("doc_key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .select(
            "doc_key",
            "line_no",
            unhex(md5(trimmed_line)).alias("digest"),
            length(trimmed_line).alias("width"),
            word_count_if_short.alias("words"),
        )
    )
    # Count distinct keys so that redelivered rows do not inflate the document count.
    n_docs = lines_df.where("line_no = 0").select("doc_key").distinct().count()
    predicates = [
        f"words >= {rule.words} AND count >= {max(rule.docs, ceil(rule.share * n_docs))}"
        for rule in rules
    ]
    boilerplate_df = (
        lines_df.where("words > 0")
        .select("digest", "words", "doc_key")
        .distinct()
        .groupBy("digest", "words")
        .count()
        .where(" OR ".join(predicates) or "false")
        .select("digest", lit(min_chars).alias("least_width"))
    )
    # Materialize the ids so AQE can split partitions skewed by a very common line in the join below.
    line_ids_df = materialize(
        lines_df.groupBy("digest")
        .count()
        .where("count > 1")
        .join(boilerplate_df, "digest", "left")
        .select("digest", "least_width", monotonically_increasing_id().alias("symbol"))
    )
    return (
        lines_df.join(line_ids_df, "digest")
        .select(
            "doc_key",
            "line_no",
            "symbol",
            greatest("width", "least_width").alias("width"),
        )
        .distinct()
        .withColumn(
            "stretch",
            expr("line_no - row_number() OVER (PARTITION BY doc_key ORDER BY line_no)"),
        )
        .groupBy("doc_key", "stretch")
        .agg(
            expr("sort_array(collect_list(struct(line_no, symbol, width))) AS lines"),
            F.sum("width").alias("chars"),
        )
        .selectExpr(
            "doc_key",
            "lines[0].line_no AS start",
            "lines[0].line_no + size(lines) AS end",
            "chars",
            "lines.symbol AS symbols",
            "lines.width AS widths",
        )
    )


def _find_maximal_repeats(first_spans_df: DataFrame) -> DataFrame:
    """Return the parts of first-occurrence spans that repeat earlier lines, as line ranges in their documents."""
    factors_df = longest_previous_factors(
        build_suffix_array(first_spans_df.select("sequence", "symbols"))
    )
    # Factors that end at the same line are suffixes of the longest one, so keep only that one.
    longest_df = factors_df.groupBy("sequence", expr("offset + length AS stop")).agg(
        F.min("offset").alias("offset")
    )
    repeats_by_span_df = longest_df.groupBy("sequence").agg(
        expr("collect_list(struct(offset, stop)) AS repeats")
    )
    return repeats_by_span_df.join(first_spans_df, "sequence").selectExpr(
        "doc_key",
        """inline(transform(repeats, r -> struct(
        start + r.offset AS start,
        start + r.stop AS end,
        aggregate(slice(widths, r.offset + 1, r.stop - r.offset), 0L, (chars, width) -> chars + width) AS chars
    )))""",
    )


def _remove_run_lines(docs: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each input ``row`` with its ``runs``, ``n_lines``, ``kept`` lines (null without runs) and new ``text``."""
    keyed_df = docs.select(
        struct("*").alias("row"), document_key(docs).alias("doc_key")
    )
    lines = split("row.text", "\n")
    return (
        keyed_df.join(broadcast_if_small(runs_df), "doc_key", "left")
        .withColumn("n_lines", coalesce(array_size(lines), lit(0)).cast("bigint"))
        # Wrap the lines in a single-element array so the text is split once instead of once per run.
        .withColumn(
            "kept",
            when(
                col("runs").isNotNull(), transform(array(lines), _lines_between_runs)[0]
            ),
        )
        .withColumn("text", coalesce(array_join("kept", "\n"), "row.text"))
    )


def _lines_between_runs(lines: Column) -> Column:
    starts = array_prepend("runs.end", 0)
    ends = array_append("runs.start", array_size(lines))
    return flatten(
        zip_with(
            starts,
            ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )
    )
