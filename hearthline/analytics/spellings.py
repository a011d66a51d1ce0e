"""Clustering of label spellings into connected components of labels at edit distance 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    sha1,
    unhex,
)

from hearthline.operators.components import connected_components
from hearthline.runtime import materialize


def _digest(*parts: Column | str) -> Column:
    """Hash text of any length to a fixed-size binary key."""
    return unhex(sha1(concat_ws("|", *parts)))


def find_one_edit_pairs(labels: DataFrame) -> DataFrame:
    """Return edges between ``node`` ids of same-source labels that differ by one insertion, deletion or substitution.

    Such labels share a wildcard pattern, formed by substituting or inserting a wildcard at one position. Each label
    is linked only to the smallest node with that pattern, which preserves the clusters without enumerating all pairs.
    """
    # Blocking: one edit leaves half of the shorter label unchanged, so labels that share no half can be skipped.
    halves = labels.withColumn(
        "base", expr("explode(array(length(label_key), length(label_key) - 1))")
    ).select(
        "node",
        explode(
            array(
                _digest(
                    "source_name", "base", expr("left(label_key, base DIV 2)"), lit("")
                ),
                _digest(
                    "source_name", "base", lit(""), expr("right(label_key, base DIV 2)")
                ),
            )
        ).alias("half"),
    )
    shared_halves = halves.groupBy("half").count().where("count > 1")
    candidates = labels.join(
        halves.join(shared_halves, "half", "left_semi"), "node", "left_semi"
    )

    patterns = materialize(_patterns(candidates))
    representatives = (
        patterns.groupBy("pattern")
        .agg(F.min("node").alias("b"), count("*").alias("members"))
        .where("members > 1")
    )
    return patterns.join(materialize(representatives), "pattern").selectExpr(
        "node AS a", "b"
    )


def _patterns(labels: DataFrame) -> DataFrame:
    """Return a hash of every wildcard pattern of each ``node``.

    A pattern of length n is split into chunks of about sqrt(n) characters. The text around a chunk is hashed once
    for all wildcard positions in that chunk, so a long label is not copied in full for each of its characters.
    """
    context = expr("left(label_key, start)"), expr(
        "substring(label_key, start + width - added + 1)"
    )
    chunks = (
        labels.withColumn("added", expr("explode(array(0, 1))"))
        .where("length(label_key) + added > 0")
        .withColumn("width", expr("int(ceil(sqrt(length(label_key) + added)))"))
        .withColumn(
            "start", expr("explode(sequence(0, length(label_key) + added - 1, width))")
        )
        .withColumn("piece", expr("substring(label_key, start + 1, width - added)"))
        .select(
            "node",
            "added",
            "piece",
            F.hex(_digest("source_name", *context)).alias("around"),
        )
    )
    positions = chunks.withColumn(
        "place", expr("explode(sequence(0, length(piece) + added - 1))")
    )
    masked_chunk = expr(
        "concat(left(piece, place), '*', substring(piece, place - added + 2))"
    )
    return positions.select("node", _digest("around", masked_chunk).alias("pattern"))


def cluster_labels(labels: DataFrame) -> DataFrame:
    """Add each cluster's most frequent label (``family_label``) and size (``family_size``) to the label counts."""
    labels = materialize(labels.withColumn("node", _digest("source_name", "label_key")))
    components = connected_components(find_one_edit_pairs(labels))
    members = materialize(
        labels.join(components, "node", "left").withColumn(
            "family", coalesce("root", "node")
        )
    )
    clusters = members.groupBy("family").agg(
        expr("min_by(label_key, struct(-occurrences, label_key)) AS family_label"),
        count("*").alias("family_size"),
    )
    # Materialize both sides so that AQE can split the skewed partition of a very large cluster.
    return members.join(materialize(clusters), "family").drop("node", "root", "family")
