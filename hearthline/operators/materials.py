"""Validate codes against the material master and map free-text stock labels to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    forall,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hearthline.functions.text import (
    code_key,
    contains_phrase,
    trim_to_null,
    trimmed,
    words_key,
)


def deduplicate_master_codes(materials: DataFrame) -> DataFrame:
    """Deduplicate the material master to one row per normalized code, ``code_key``.

    ``is_active`` is true if any of the code's rows is not marked inactive. The first such row provides
    ``master_code``, the canonical spelling, and ``master_name``, which is null if blank.
    """
    entry = struct(
        "material_id",
        trimmed("material_code").alias("code"),
        trim_to_null("material_name").alias("name"),
    )
    materials_with_code = materials.where(trim_to_null("material_code").isNotNull())
    first_active = F.min(when(expr("is_active IS NOT FALSE"), entry)).alias("entry")
    return (
        materials_with_code.groupBy(code_key("material_code").alias("code_key"))
        .agg(first_active)
        .selectExpr(
            "code_key",
            "entry IS NOT NULL AS is_active",
            "entry.code AS master_code",
            "entry.name AS master_name",
        )
    )


def has_active_code(materials: DataFrame) -> bool:
    """Return whether the master has any active code. If it has none, it has probably failed to load."""
    return not deduplicate_master_codes(materials).where("is_active").isEmpty()


def with_code_status(
    df: DataFrame, materials: DataFrame, code_col: str = "material_code"
) -> DataFrame:
    """Add ``code_status``: ``active``, ``inactive`` or ``unknown``. Matching ignores case and surrounding whitespace."""
    master_codes = deduplicate_master_codes(materials).selectExpr(
        "code_key AS _code_key", "is_active AS _is_active"
    )
    status = expr(
        "CASE WHEN _is_active THEN 'active' WHEN NOT _is_active THEN 'inactive' ELSE 'unknown' END"
    )
    joined = df.join(master_codes, code_key(code_col) == col("_code_key"), "left")
    return joined.withColumn("code_status", status).drop("_code_key", "_is_active")


def join_active_codes(
    df: DataFrame, materials: DataFrame, code_col: Column | str, **outputs: str
) -> DataFrame:
    """Left join the active codes of :func:`deduplicate_master_codes`. ``outputs`` maps aliases to its columns."""
    active_codes = deduplicate_master_codes(materials).where("is_active")
    lookup = active_codes.selectExpr(
        "code_key AS _code_key",
        *(f"{column} AS {alias}" for alias, column in outputs.items()),
    )
    return df.join(lookup, code_key(code_col) == col("_code_key"), "left").drop(
        "_code_key"
    )


def resolve_codes(df: DataFrame, materials: DataFrame, code_col: Column) -> DataFrame:
    """Add ``material_code``: the canonical spelling of an active code, matched as is, then without a ``_mt`` suffix."""
    df = join_active_codes(df, materials, code_col, _as_written="master_code")
    df = join_active_codes(
        df,
        materials,
        regexp_replace(code_key(code_col), r"_mt\z", ""),
        _bare="master_code",
    )
    return df.withColumn("material_code", coalesce("_as_written", "_bare")).drop(
        "_as_written", "_bare"
    )


def map_labels(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``report_key``, ``match_kind`` and ``db_code`` by matching each line's ``label_text`` to its spec's rules.

    The first rule without keywords whose label has the same words takes precedence, followed by the first rule whose
    keywords all occur as phrases. The database code is resolved separately, from the matching rules that have one.
    """
    rule = struct(
        (size("keywords") > 0).alias("by_keywords"),
        "rule_id",
        "field_name",
        when(trim_to_null("material_code").isNotNull(), col("material_code")).alias(
            "code"
        ),
        words_key("label_text").alias("words"),
        transform("keywords", words_key).alias("phrases"),
    )
    rules_by_spec = rules.groupBy("spec_id").agg(
        sort_array(collect_list(rule)).alias("_rules")
    )
    label_words = col("_words")

    def matches_label(candidate: Column) -> Column:
        has_keywords = forall(
            candidate["phrases"], lambda phrase: contains_phrase(label_words, phrase)
        )
        return when(candidate["by_keywords"], has_keywords).otherwise(
            candidate["words"] == label_words
        )

    return (
        lines.withColumn("_words", words_key("label_text"))
        .join(rules_by_spec, "spec_id", "left")
        .withColumn("_rules", F.filter("_rules", matches_label))
        .withColumns(
            {
                "report_key": expr("get(_rules, 0).field_name"),
                "match_kind": expr(
                    "CASE get(_rules, 0).by_keywords WHEN false THEN 'exact' WHEN true THEN 'keywords' "
                    "ELSE 'none' END"
                ),
                "db_code": expr("get(array_compact(_rules.code), 0)"),
            }
        )
        .drop("_words", "_rules")
    )
