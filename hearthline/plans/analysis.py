"""Analytics jobs over the loaded tables and report labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    count,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    regexp_substr,
)

from hearthline.analytics import burden, regimes, silicon
from hearthline.analytics.limits import compute_sigma_clipped_limits
from hearthline.analytics.spellings import cluster_labels
from hearthline.feeds.production import NUM_LABEL_COLUMNS
from hearthline.functions.text import compact_key
from hearthline.operators.batches import CASTS_TABLE, CHEMISTRY_TABLES, get_live_rows
from hearthline.runtime import materialize
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_MIN_LABEL_LENGTH = 8


def _read_live_rows(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    return get_live_rows(PlantData(spark, data_dir)["stored_rows"], *tables)


def charge_production_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily charge weights against the production report tonnages, with a 5% tolerance."""
    return burden.reconcile_tonnages(
        _read_live_rows(spark, data_dir, "charge_data", "dpr_data")
    )


def burden_iron_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the iron input of each charge and how much of its burden is covered by an assay."""
    chemistry = _read_live_rows(spark, data_dir, "ore_chemistry", "sinter_chemistry")
    return burden.compute_iron_input(
        _read_live_rows(spark, data_dir, "charge_data"), chemistry
    )


def cast_burden_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cast's silicon content to the burden charged four to eight hours earlier."""
    return burden.join_burden_to_casts(
        _read_live_rows(spark, data_dir, CASTS_TABLE),
        _read_live_rows(spark, data_dir, "charge_data"),
    )


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days of cover for each stock level at the previous week's charging rate."""
    return burden.compute_days_of_cover(
        _read_live_rows(spark, data_dir, "raw_material_stock"),
        _read_live_rows(spark, data_dir, "charge_data"),
    )


def fuel_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by fuel consumption per tonne of hot metal for each month and financial year."""
    return burden.compute_fuel_rates(_read_live_rows(spark, data_dir, "dpr_data"))


def measure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, minimum and maximum, and approximate quantiles of each stored measure."""
    amounts = (
        _read_live_rows(spark, data_dir)
        .select("table_name", inline("payload"))
        .where("amount IS NOT NULL")
    )
    stats = amounts.groupBy("table_name", "field_name").agg(
        count("*").alias("value_count"),
        F.min("amount").alias("min_value"),
        F.max("amount").alias("max_value"),
        percentile_approx("amount", list(QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    return stats.withColumns(
        {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
    ).drop("estimates")


def clipped_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma limits for each site's lab values, excluding outliers such as misplaced decimal points."""
    amounts = _read_live_rows(spark, data_dir, *CHEMISTRY_TABLES).select(
        "site_id", "table_name", "row_key", inline("payload")
    )
    values = amounts.where("amount IS NOT NULL").withColumnsRenamed(
        {"row_key": "material_code", "amount": "value"}
    )
    return compute_sigma_clipped_limits(
        values, ["site_id", "table_name", "material_code", "field_name"]
    )


def label_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stock and production labels with their misspellings to suggest new aliases."""
    data = PlantData(spark, data_dir)
    workbooks = (
        data["workbooks"]
        .where("source_name IN ('yard_stock', 'production')")
        .select("file_id", "source_name")
    )
    cells = data["sheet_cells"].where(
        f"kind = 'text' AND col_no <= {NUM_LABEL_COLUMNS} AND length(txt) >= {_MIN_LABEL_LENGTH}"
    )
    text_counts = (
        cells.join(materialize(workbooks), "file_id")
        .groupBy("source_name", "txt")
        .count()
    )
    # Map non-labels to null instead of filtering: a filter would be pushed down and evaluated for every cell.
    label_key = regexp_substr(
        compact_key("txt"), lit(f"^[a-z].{{{_MIN_LABEL_LENGTH - 1},}}")
    )
    labels = text_counts.select(
        "source_name",
        "count",
        explode(array_compact(array(label_key))).alias("label_key"),
    )
    return cluster_labels(
        labels.groupBy("source_name", "label_key").agg(
            F.sum("count").alias("occurrences")
        )
    )


def silicon_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the silicon model on each site's earlier casts, save it, and score the later casts with the saved model."""
    examples = materialize(silicon.build_examples(cast_burden_window(spark, data_dir)))
    model = Warehouse(spark, out_dir).save(
        silicon.fit(examples.where("NOT is_scored")), "silicon_model"
    )
    return silicon.predict(examples.where("is_scored"), model).selectExpr(
        "site_id", "cast_no", "date_time", "silicon AS actual", "baseline", "predicted"
    )


def burden_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster charges into four burden regimes and save each regime's mean shares."""
    clustered = regimes.cluster_regimes(
        materialize(
            regimes.compute_burden_shares(
                _read_live_rows(spark, data_dir, "charge_data")
            )
        )
    )
    regime_means = clustered.groupBy("regime").agg(
        count("*").alias("charges"),
        *(avg(share).alias(share) for share in regimes.SHARE_COLUMNS),
    )
    Warehouse(spark, out_dir).save(regime_means, "regimes")
    return clustered
