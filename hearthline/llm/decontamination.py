"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.llm.corpus import drop_documents
from hearthline.llm.phrase_index import PositionalIndex
from hearthline.runtime import materialize_result, new_scratch_path

WINDOW_WORDS = 13
SLOP_WORDS = 2
CONTAMINATED_PERCENT = 5


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure how much of each indexed document overlaps with ``benchmark`` (``item_id``, ``text``).

    A word is a *hit* if it is part of a match of ``window`` consecutive words of an item, or of an entire shorter
    item. Returns one row per indexed row with ``doc_id``, ``doc_key``, ``n_words``, ``n_hit`` and

    - ``item_ids``: ids of the exactly matched items, as sorted strings;
    - ``contaminated``: whether at least one word, and at least ``percent`` percent of the words, are hits;
    - ``n_near_hit``: like ``n_hit``, but allowing ``slop`` inserted words per match;
    - ``spans``: all exact and near matches.

    Null and empty texts have no words and match nothing. Duplicate items count once, and an item with a null id
    produces hits but is omitted from ``item_ids``. If the benchmark is empty, no document is flagged.
    """
    matches = index.search(
        benchmark.selectExpr("string(item_id) AS query_id", "text"), window, slop
    )

    def added_coverage_sql(partition_by: str) -> str:
        window_spec = f"PARTITION BY {partition_by} ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"greatest(end - greatest(start, max(end) OVER ({window_spec})), 0)"

    hits_by_document = (
        matches.selectExpr(
            "*",
            f"{added_coverage_sql('entry, exact')} AS alike",
            f"{added_coverage_sql('entry')} AS overall",
        )
        .groupBy("entry")
        .agg(
            expr("sum(alike) FILTER (WHERE exact) AS n_hit"),
            expr("sum(overall) AS n_near_hit"),
            expr("sort_array(collect_set(query_id) FILTER (WHERE exact)) AS item_ids"),
            expr(
                "sort_array(collect_list(struct(start, end, query_id AS item_id, exact))) AS spans"
            ),
        )
    )
    return (
        index.documents()
        .join(hits_by_document, "entry", "left")
        .fillna(0, ["n_hit", "n_near_hit"])
        .selectExpr(
            "doc_id",
            "doc_key",
            "n_words",
            "n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words AS contaminated",
            "n_near_hit",
            "coalesce(spans, array()) AS spans",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Run :func:`measure_contamination` against a temporary index of ``docs``.

    Long texts are indexed without truncation. Every input row yields an output row, including duplicate rows and
    rows with null or duplicate ids. Extra columns are ignored, and empty input produces an empty result.
    """

    def index_and_measure() -> DataFrame:
        index = PositionalIndex(docs.sparkSession, new_scratch_path(docs.sparkSession))
        index.add(docs)
        return measure_contamination(index, benchmark, **settings)

    return materialize_result(docs.sparkSession, index_and_measure)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""

    def find_contaminated_keys() -> DataFrame:
        return (
            find_contamination(docs, benchmark, **settings)
            .where("contaminated")
            .select("doc_key")
            .distinct()
        )

    return drop_documents(
        docs, materialize_result(docs.sparkSession, find_contaminated_keys)
    )
