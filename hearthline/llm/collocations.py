"""Collocation mining on a weighted de Bruijn graph.

Only the longest n-grams are counted from the texts. Each is an edge between two overlapping (n-1)-gram nodes: its
prefix and its suffix. Edges that always occur in sequence, as in a passage shared by many documents, are compacted
into one path. The count of a shorter phrase is then its outgoing flow plus the number of segments that end with it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from hearthline.llm.corpus import UNDETERMINED_LANG, phrase_at, sanitize_text
from hearthline.llm.edge_counts import compute_phrase_weights
from hearthline.operators.merge import union_all
from hearthline.operators.skew import hot_key_join, salted_join
from hearthline.runtime import materialize, materialize_result

MAX_WORDS = 3
MIN_COUNT = 10
CONTAINED_PERCENT = 50
SCORE_SCALE = 1_000_000
_PHRASE_KEYS = ["lang", "phrase"]


@dataclass(frozen=True)
class PhraseGraph:
    """Compacted per-language graph of the edges that occur at least ``min_count`` times.

    ``paths`` holds the ``words`` and ``weight`` of each maximal unary path. ``stubs`` holds the outgoing flow of each
    shorter ``phrase`` that the paths do not cover: ``onward`` for infrequent edges and ``ends`` for segment endings.
    """

    paths: DataFrame
    stubs: DataFrame
    edge_words: int
    min_count: int


def build_phrase_graph(
    docs: DataFrame, edge_words: int = MAX_WORDS, min_count: int = MIN_COUNT
) -> PhraseGraph:
    """Build the phrase graph from the ``text`` and ``lang`` columns, without truncating long texts.

    Texts are ASCII-lowercased, split into segments on line breaks and ``. , ; : ! ?``, and tokenized on spaces and
    tabs. Null text is treated as empty and a null language as ``und``. Duplicate rows are counted separately.
    """
    if edge_words < 2:
        raise ValueError("an edge needs at least two words")
    language = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANG))
    texts = docs.select(language.alias("lang"), sanitize_text().alias("text"))
    weights = materialize(compute_phrase_weights(texts, edge_words, min_count))
    stubs = weights.where(
        f"n_words < {edge_words} OR onward < {min_count}"
    ).withColumns(
        {
            "phrase": _phrase_prefix(edge_words - 1),
            "n_words": least("n_words", lit(edge_words - 1)),
        }
    )
    edges = weights.where(
        f"n_words = {edge_words} AND onward >= {min_count}"
    ).selectExpr(*_PHRASE_KEYS, "onward AS weight")
    paths = materialize_result(
        docs.sparkSession, lambda: _compact_unary_paths(edges, stubs, edge_words - 1)
    )
    return PhraseGraph(paths, stubs, edge_words, min_count)


def count_phrases(graph: PhraseGraph) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and the exact ``count`` of each phrase that meets ``graph.min_count``.

    The empty phrase precedes every word, so its count is the total word count for the language.
    """

    def explode_path_phrases(n_words: int, margin: int) -> DataFrame:
        """Emit each path's phrases except ``margin`` at either end. They occur nowhere else, so they take its weight."""
        positions = expr(f"sequence({margin}, size(words) - {n_words + margin})")
        phrase = explode(
            transform(positions, lambda start: phrase_at(col("words"), start, n_words))
        )
        return graph.paths.where(f"size(words) >= {n_words + 2 * margin}").select(
            "lang",
            phrase.alias("phrase"),
            lit(n_words).alias("n_words"),
            col("weight").alias("count"),
        )

    def sum_outflow(outgoing: DataFrame, n_words: int) -> DataFrame:
        stub_counts = graph.stubs.where(f"n_words = {n_words}").selectExpr(
            *_PHRASE_KEYS, "onward + ends AS count"
        )
        combined = outgoing.select(
            "lang", _phrase_prefix(n_words).alias("phrase"), "count"
        ).union(stub_counts)
        return combined.groupBy(*_PHRASE_KEYS).agg(
            lit(n_words).alias("n_words"), F.sum("count").alias("count")
        )

    node_words = graph.edge_words - 1
    first_node = f"array_join(slice(words, 1, {node_words}), ' ')"
    path_starts = graph.paths.selectExpr(
        "lang", f"{first_node} AS phrase", "weight AS count"
    )
    node_counts = materialize(
        sum_outflow(path_starts, node_words).union(
            explode_path_phrases(node_words, margin=1)
        )
    )
    counts_by_length = [explode_path_phrases(graph.edge_words, margin=0), node_counts]
    for n_words in reversed(range(node_words)):
        counts_by_length.append(materialize(sum_outflow(counts_by_length[-1], n_words)))
    return union_all(counts_by_length).where(col("count") >= graph.min_count)


def score_collocations(
    graph: PhraseGraph, contained_percent: int = CONTAINED_PERCENT
) -> DataFrame:
    """Score each phrase of two or more words by its lowest-scoring split.

    A split scores a^2 / (l * r), where ``a`` is the phrase count and ``l`` and ``r`` are the counts of its left and
    right parts. Scores are integer millionths, rounded down in exact arithmetic; ties go to the leftmost split.
    A phrase is dropped if a longer phrase contains it and has at least ``contained_percent`` of its count.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (total words in the language) and ``score``. The result
    is empty if the graph has no frequent phrases.
    """
    counts = count_phrases(graph)
    spans = ", ".join(
        f"({start} AS first, {size} AS size)"
        for size in range(1, graph.edge_words)
        for start in range(graph.edge_words - size + 1)
    )
    subphrases = (
        counts.where("n_words > 1")
        .selectExpr(
            "lang",
            "phrase AS whole",
            "n_words",
            "count AS a",
            f"inline(array({spans}))",
        )
        .where("size < n_words AND first + size <= n_words")
        .withColumn(
            "phrase", expr("array_join(slice(split(whole, ' '), first + 1, size), ' ')")
        )
    )
    sides = subphrases.where("first = 0 OR first + size = n_words").withColumn(
        "cut", expr("if(first = 0, size, first)")
    )
    # The join key is skewed: function words form one side of a large share of all phrases.
    side_counts = hot_key_join(
        sides, counts.drop("n_words"), _PHRASE_KEYS, spread_by="whole"
    )
    splits = (
        side_counts.repartition("lang", "whole")
        .groupBy("lang", "whole", "a", "cut")
        .agg(
            expr("max(count) FILTER (WHERE first = 0) AS l"),
            expr("max(count) FILTER (WHERE first > 0) AS r"),
        )
    )
    score = expr(
        f"CAST(a AS decimal(38)) * a * {SCORE_SCALE} div (CAST(l AS decimal(38)) * r) AS score"
    )
    scored = splits.groupBy("lang", col("whole").alias("phrase"), "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )
    contained = (
        subphrases.where("size > 1")
        .groupBy(*_PHRASE_KEYS)
        .agg(F.max("a").alias("longer"))
    )
    retained = scored.join(contained, _PHRASE_KEYS, "left").where(
        f"(100 * longer >= {contained_percent} * a) IS NOT TRUE"
    )
    totals = counts.where("n_words = 0").selectExpr("lang", "count AS n")
    return salted_join(retained, totals, ["lang"], spread_by="phrase").select(
        *_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def get_top_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Return the top ``per_language`` phrases for each language, with a 1-based ``rank``.

    Phrases are ordered by descending score, descending count, then UTF-8 bytes. The top-k runs in stages over
    progressively fewer hash buckets, so no single task sorts an entire language.
    """
    for n_buckets in (1_024, 32, 1):
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(n_buckets)))
        rank = row_number().over(window.orderBy(desc("score"), desc("a"), "phrase"))
        scored = scored.withColumn("rank", rank.cast("bigint")).where(
            col("rank") <= per_language
        )
    return scored


def _phrase_prefix(n_words: int) -> Column:
    return substring_index("phrase", " ", n_words)


def _compact_unary_paths(
    edges: DataFrame, stubs: DataFrame, node_words: int
) -> DataFrame:
    """Merge edges into paths at nodes whose entire flow enters through one edge and leaves through one edge.

    No segment starts at such a node, so these nodes cannot form a cycle and a path is never longer than a segment.
    """

    def with_node_role(df: DataFrame, n_words: int, role: str) -> DataFrame:
        return df.withColumns(
            {"node": substring_index("phrase", " ", n_words), "role": lit(role)}
        )

    stub_nodes = stubs.where(f"n_words = {node_words}").select(*_PHRASE_KEYS)
    nodes = (
        union_all(
            [
                with_node_role(edges, -node_words, "in"),
                with_node_role(edges, node_words, "out"),
                with_node_role(stub_nodes, node_words, "leak"),
            ]
        )
        .groupBy("lang", "node")
        .agg(
            expr("count(*) = 2 AND min(weight) = max(weight) AS is_unary"),
            expr("max(phrase) FILTER (WHERE role = 'out') AS phrase"),
            expr("max(phrase) FILTER (WHERE role = 'in') AS head"),
        )
    )
    links = nodes.where("is_unary AND phrase IS NOT NULL AND head IS NOT NULL")
    path_edges = edges.join(
        _resolve_path_heads(links), _PHRASE_KEYS, "left"
    ).selectExpr(
        "lang",
        "weight",
        "coalesce(head, phrase) AS head",
        "struct(steps, if(head IS NULL, phrase, substring_index(phrase, ' ', -1)) AS words) AS member",
    )
    words = split(array_join(sort_array(collect_list("member"))["words"], " "), " ")
    return (
        path_edges.groupBy("lang", "head", "weight")
        .agg(words.alias("words"))
        .drop("head")
    )


def _resolve_path_heads(links: DataFrame) -> DataFrame:
    """Resolve each edge's predecessor link to the ``head`` of its path, ``steps`` edges back.

    Uses pointer jumping: link length doubles each iteration, and a link that falls short has reached its head.
    """
    links = materialize(links.selectExpr(*_PHRASE_KEYS, "head", "1L AS steps"))
    stride = 1
    while not links.where(f"steps = {stride}").isEmpty():
        next_hops = links.selectExpr(
            "lang", "phrase AS head", "head AS further", "steps AS more"
        )
        extended = (
            links.where(f"steps = {stride}")
            .join(next_hops, ["lang", "head"], "left")
            .selectExpr(
                *_PHRASE_KEYS,
                "coalesce(further, head) AS head",
                "steps + coalesce(more, 0) AS steps",
            )
        )
        links = materialize(links.where(f"steps < {stride}").union(extended))
        stride = 2 * stride
    return links
