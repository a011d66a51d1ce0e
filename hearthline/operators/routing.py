"""Pivot and unpivot between per-material rows and wide reports with category-property columns, e.g. ``ore 1 fe_t``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
)


def material_category(material_code: str) -> str:
    """Convert a material code to its category name in wide reports: ``nut_coke_1`` becomes ``nut coke 1``."""
    return material_code.replace("_", " ")


def material_tables(specs: Iterable[Row]) -> dict[str, str]:
    """Map each material code in the specs, for belt or yard samples, to its output table."""
    return {
        code: spec.table_name
        for spec in specs
        for code in (spec.material_code, spec.offline_code)
        if code
    }


def pivot_by_material(
    df: DataFrame, keys: Sequence[str], properties: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Pivot to one row per key, with a column for each listed property of each ``material_code``.

    Equivalent to a full outer join of all materials' rows, but computed in a single aggregation.
    """
    measures = list(
        dict.fromkeys(name for names in properties.values() for name in names)
    )
    entry = struct("material_code", struct(*measures))
    filtered = df.where(col("material_code").isin(*properties))
    grouped = filtered.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("materials")
    )
    columns = [
        values[name].alias(f"{material_category(code)} {name}")
        for code, names in properties.items()
        for values in [col("materials")[code]]
        for name in names
    ]
    return grouped.select(*keys, *columns)


def route_by_material(
    wide_report: DataFrame, keys: Sequence[str], tables: Mapping[str, str]
) -> DataFrame:
    """Unpivot a wide report to one row per non-null value, with ``material_code``, ``property`` and ``table_name``.

    A column belongs to a material if its name starts with the material's category followed by a space, so ``ore 1``
    never matches ``ore 10 p``. Other columns are ignored. No shuffle is required.
    """
    routes = {}
    for index, column in enumerate(wide_report.columns):
        code = next(
            (
                code
                for code in tables
                if column.startswith(f"{material_category(code)} ")
            ),
            None,
        )
        if code and column not in keys:
            routes[f"_{index}"] = (code, column[len(code) + 1 :], tables[code])

    # Headers may contain dots or differ only in case, so reference columns by position.
    renamed = wide_report.toDF(
        *(
            column if column in keys else f"_{index}"
            for index, column in enumerate(wide_report.columns)
        )
    )
    amounts = expr(f"CAST(array({', '.join(routes)}) AS array<double>)")
    unpivoted = renamed.select(
        *keys, posexplode(amounts).alias("place", "amount")
    ).where("amount IS NOT NULL")
    route_columns = [
        get(
            lit([route[field_index] for route in routes.values()]).cast(
                "array<string>"
            ),
            "place",
        ).alias(name)
        for field_index, name in enumerate(["material_code", "property", "table_name"])
    ]
    return unpivoted.select(*keys, *route_columns, "amount")
