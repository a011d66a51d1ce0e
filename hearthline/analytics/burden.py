"""Material balances for the furnace burden. All functions expect live rows as input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    format_string,
    inline,
    inline_outer,
    lit,
    month,
    rint,
    when,
    year,
)

from hearthline.functions.dates import financial_year_label, local_day, add_hours
from hearthline.functions.numbers import exact_array_sum, exact_sum
from hearthline.operators.batches import payload_amount
from hearthline.operators.ordered import (
    Series,
    asof_join,
    rank_rows,
    with_trailing_sums,
)
from hearthline.runtime import materialize

BURDEN_COLUMN_PATTERN = r"^(sinter|pellet|ore|flux|coke|nut_coke)_\d+_mt\z"
IRON_BEARING_COLUMN_PATTERN = r"^(sinter|pellet|ore)_\d+_mt\z"
COKE_COLUMNS = ("coke_1_mt", "coke_2_mt", "nut_coke_1_mt", "nut_coke_2_mt")

# Charged tonnage reconciles if it falls within this percentage range of the reported tonnage.
TOLERANCE_PERCENT_RANGE = (95, 105)
# Minimum and maximum hours for a charge to reach the hearth after it is dumped.
DESCENT_HOURS = (4, 8)
USAGE_WINDOW_DAYS = 7


def sum_matching_columns(pattern: str, positive: bool = False) -> Column:
    """Sum a row's non-null payload amounts (only those > 0 if ``positive``) whose field name matches ``pattern``."""
    entries = expr(
        f"filter(payload, entry -> entry.amount {'> 0' if positive else 'IS NOT NULL'})"
    )
    return exact_array_sum(
        F.filter(entries, lambda entry: entry["field_name"].rlike(pattern))["amount"]
    )


def reconcile_tonnages(df: DataFrame) -> DataFrame:
    """Reconcile charged tonnage against the production report for each site, day and material."""
    amounts = df.select(
        "site_id",
        "table_name",
        local_day("date_time").alias("report_day"),
        inline("payload"),
    )
    burden = amounts.where(
        col("amount").isNotNull() & col("field_name").rlike(BURDEN_COLUMN_PATTERN)
    )
    totals = (
        burden.groupBy("site_id", "report_day", "field_name")
        .agg(
            exact_sum(
                expr("CASE WHEN table_name = 'charge_data' THEN amount END")
            ).alias("charged_mt"),
            exact_sum(expr("CASE WHEN table_name = 'dpr_data' THEN amount END")).alias(
                "reported_mt"
            ),
        )
        .withColumn(
            "ratio", expr("CASE WHEN reported_mt > 0 THEN charged_mt / reported_mt END")
        )
    )

    min_pct, max_pct = TOLERANCE_PERCENT_RANGE
    charged, reported = (
        col(name).try_cast("decimal(34,18)") for name in ("charged_mt", "reported_mt")
    )
    within_tolerance = coalesce(
        (charged * 100).between(reported * min_pct, reported * max_pct),
        (col("ratio") * 100).between(min_pct, max_pct),
    )
    status = (
        when(col("charged_mt").isNull(), "no_charges")
        .when(col("ratio").isNull(), "no_report")
        .when(within_tolerance, "agrees")
        .otherwise("differs")
    )
    return totals.withColumn("verdict", status)


def compute_iron_input(charges: DataFrame, chemistry: DataFrame) -> DataFrame:
    """Compute the iron in each charge from its iron-bearing tonnages and each material's latest assay at that time."""
    iron_entries = F.filter(
        "payload",
        lambda entry: (entry["amount"] > 0)
        & entry["field_name"].rlike(IRON_BEARING_COLUMN_PATTERN),
    )
    charge_materials = materialize(
        charges.select("row_id", "site_id", "date_time", inline_outer(iron_entries))
    )
    assays = (
        chemistry.withColumn("fe_t", payload_amount("fe_t"))
        .where("fe_t > 0")
        .selectExpr(
            "site_id",
            "concat(row_key, '_mt') AS field_name",
            "date_time",
            "row_id",
            "struct(fe_t, date_time) AS assay",
        )
    )
    with_assays = asof_join(
        charge_materials,
        assays,
        ["site_id", "field_name"],
        "date_time",
        "assay",
        "row_id",
    )
    totals = with_assays.groupBy("row_id", "site_id", "date_time").agg(
        expr("coalesce(sum(amount), 0) AS bearing_mt"),
        expr("coalesce(sum(amount) FILTER (WHERE assay IS NOT NULL), 0) AS assayed_mt"),
        expr("sum(amount * assay.fe_t) / 100 AS iron_mt"),
        F.min("assay.date_time").alias("oldest_assay"),
    )
    return totals.selectExpr(
        "* EXCEPT (oldest_assay)",
        "try_divide(100 * iron_mt, assayed_mt) AS fe_pct",
        "oldest_assay",
    )


def join_burden_to_casts(casts: DataFrame, charges: DataFrame) -> DataFrame:
    """Return each cast with the count, tonnage and coke share of the charges dumped ``DESCENT_HOURS`` before it."""
    min_lag_hours, max_lag_hours = DESCENT_HOURS
    shifted_charges = charges.select(
        "site_id",
        add_hours("date_time", min_lag_hours).alias("date_time"),
        lit(1).alias("charges"),
        sum_matching_columns(r"_mt\z").alias("burden_mt"),
        sum_matching_columns(r"(?s)^(?=(nut_)?coke_).*_mt\z").alias("coke_mt"),
    )
    cast_rows = casts.select(
        "site_id",
        col("row_key").alias("cast_no"),
        "date_time",
        payload_amount("chem_pct_si").alias("silicon"),
    )
    with_totals = with_trailing_sums(
        cast_rows,
        shifted_charges,
        ["site_id"],
        "date_time",
        (max_lag_hours - min_lag_hours) * 3600,
        ["charges", "burden_mt", "coke_mt"],
    )
    # Round so that floating-point residue from offsetting corrections is not treated as a positive burden.
    return with_totals.withColumn(
        "coke_share",
        expr("CASE WHEN round(burden_mt, 10) > 0 THEN coke_mt / burden_mt END"),
    )


def compute_days_of_cover(stock: DataFrame, charges: DataFrame) -> DataFrame:
    """Compute days of cover for each stock level from the material's usage over the previous ``USAGE_WINDOW_DAYS``."""
    # Append a null sentinel entry so that every day with charges is counted, regardless of their payload.
    entries = expr(
        "inline(array_append(filter(payload, entry -> entry.amount IS NOT NULL), NULL))"
    )
    grouped_by_day = charges.select(
        "site_id", local_day("date_time").alias("day"), entries
    ).groupBy("site_id", "day", "field_name")
    following_days = expr(f"explode(sequence(day + 1, day + {USAGE_WINDOW_DAYS}))")
    usage = materialize(
        grouped_by_day.agg(exact_sum(col("amount")).alias("amount"))
        .withColumn("day", following_days)
        .groupBy("site_id", "day", "field_name")
        .agg(
            count("*").cast("int").alias("charge_days"),
            exact_sum(col("amount")).alias("used_mt"),
        )
    )
    stock_levels = stock.select(
        "site_id",
        "row_key",
        "date_time",
        payload_amount("stock_mt").alias("stock_mt"),
        local_day("date_time").alias("day"),
        expr("concat(row_key, '_mt') AS field_name"),
    ).where("stock_mt IS NOT NULL")
    charge_day_counts = usage.where("field_name IS NULL").select(
        "site_id", "day", "charge_days"
    )
    stock_with_usage = (
        stock_levels.join(charge_day_counts, ["site_id", "day"], "left")
        .join(usage.drop("charge_days"), ["site_id", "day", "field_name"], "left")
        .fillna(0, ["charge_days", "used_mt"])
    )
    return stock_with_usage.selectExpr(
        "site_id",
        "row_key AS material_code",
        "date_time",
        "stock_mt",
        "charge_days",
        "used_mt",
        "CASE WHEN used_mt > 0 THEN stock_mt * charge_days / used_mt END AS cover_days",
    )


def compute_fuel_rates(reports: DataFrame) -> DataFrame:
    """Compute each site's fuel rate (kg per tonne of hot metal) by month and financial year, and rank the sites."""
    day = local_day("date_time")
    periods = create_map(
        lit("month"),
        format_string("%04d-%02d", year(day), month(day)),
        lit("year"),
        financial_year_label(day),
    )
    daily_amounts = reports.select(
        "site_id",
        payload_amount("total_hot_metal_mt").alias("hot_metal"),
        sum_matching_columns(rf"^({'|'.join(COKE_COLUMNS)})\z").alias("coke"),
        coalesce(payload_amount("pci_mt"), lit(0.0)).alias("pci"),
        explode(periods).alias("period_kind", "period_label"),
    ).where("hot_metal > 0")
    rates = (
        daily_amounts.groupBy("site_id", "period_kind", "period_label")
        .agg(
            count("*").alias("reports"),
            F.sum("hot_metal").alias("hot_metal_mt"),
            expr("1000 * sum(coke) / sum(hot_metal) AS coke_rate"),
            expr("1000 * sum(pci) / sum(hot_metal) AS pci_rate"),
        )
        .withColumn("fuel_rate", expr("coke_rate + pci_rate"))
    )
    # The inner bround removes floating-point noise so that exact ties round half to even.
    rates = materialize(
        rates.withColumn("rounded", expr("bround(bround(fuel_rate, 9), 3)"))
    )
    rank_spec = Series(
        ["period_kind", "period_label"], ["rounded"], segment=rint("rounded")
    )
    return rank_rows(rates, rank_spec, "fuel_rank").select(
        *rates.columns[:-1], col("fuel_rank").cast("int")
    )
