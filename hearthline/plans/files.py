"""Jobs over the sites' file server listings: workbook cataloguing, source file selection and change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
)

from hearthline.functions.dates import financial_year, financial_year_label, local_day
from hearthline.functions.filenames import extension
from hearthline.monitoring.listings import (
    DAILY_SOURCE,
    YEARLY_SOURCE,
    current_files,
    current_revisions,
    excel_files,
    feed_inputs,
    match_sources,
    named_periods,
    period_suffix,
    track_revisions,
)
from hearthline.operators.ordered import asof_join
from hearthline.operators.skew import salted_join
from hearthline.runtime import materialize
from hearthline.sources.tables import PlantData


def workbook_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed workbook with its first and last seen times, revision count and latest metadata."""
    files = excel_files(PlantData(spark, data_dir)["folder_listings"])
    revisions = files.groupBy("site_id", "file_path", "mtime", "size_bytes").agg(
        F.min("poll_ts").alias("first_seen"),
        F.max("poll_ts").alias("last_seen"),
        count_distinct("poll_ts").alias("polls"),
    )
    return revisions.groupBy("site_id", "file_path").agg(
        extension("file_path").alias("extension"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("polls").alias("polls"),
        count("*").alias("revisions"),
        max_by("mtime", "last_seen").alias("mtime"),
        max_by("size_bytes", "last_seen").alias("size_bytes"),
    )


def source_file_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate report sources for each listed workbook and the type of file name match."""
    data = PlantData(spark, data_dir)
    files = (
        excel_files(data["folder_listings"])
        .select("site_id", "folder", "file_name", "file_path")
        .distinct()
    )
    return match_sources(files, data["sheet_specs"]).selectExpr(
        "site_id",
        "file_path",
        "source_name",
        "name.clean AS clean_name",
        "if(contains(name.clean, tag.clean), 'substring', 'words') AS match_kind",
    )


def current_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the file to read per source and poll, preferring the period's expected name, then the latest modified."""
    return current_files(PlantData(spark, data_dir)).select(
        "site_id",
        "poll_ts",
        "source_name",
        "choice.revision.*",
        "candidates",
        "choice.is_expected",
    )


def expected_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financial year, expected files and whether they were ever listed, for each site and monitored day.

    Periods are extracted from the file names so that files can be matched to days with an equi-join.
    """
    data = PlantData(spark, data_dir)
    listings = data["folder_listings"]
    files = excel_files(listings).select("site_id", "folder", "file_name").distinct()
    seen = (
        named_periods(match_sources(files, data["sheet_specs"]))
        .select("site_id", "source_name", "suffix")
        .distinct()
    )

    tags = {spec.source_name: spec.file_tag for spec in data.specs}
    sources = (DAILY_SOURCE, YEARLY_SOURCE)
    tag_map = create_map(
        *(lit(item) for source in sources for item in (source, tags.get(source)))
    )
    monitored_days = sequence(local_day(F.min("poll_ts")), local_day(F.max("poll_ts")))
    expected = (
        listings.groupBy("site_id")
        .agg(monitored_days.alias("days"))
        .select("site_id", explode("days").alias("report_day"))
        .select("*", explode(tag_map).alias("source_name", "file_tag"))
        .withColumn("suffix", period_suffix(col("report_day")))
    )
    joined = expected.join(seen.withColumn("is_seen", lit(True)), seen.columns, "left")
    return joined.groupBy("site_id", "report_day").agg(
        financial_year("report_day").alias("fy_start"),
        financial_year_label("report_day").alias("fy_label"),
        *(
            expr(
                f"max(file_tag || suffix) FILTER (WHERE source_name = '{s}') AS {s}_name"
            )
            for s in sources
        ),
        *(
            expr(f"count(is_seen) FILTER (WHERE source_name = '{s}') > 0 AS {s}_seen")
            for s in sources
        ),
    )


def changed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the file watcher: return the sources whose file differs from the last fetched revision as of each poll.

    Until a source is first fetched, the site's first poll serves as its baseline.
    """
    data = PlantData(spark, data_dir)
    source_key = ["site_id", "source_name"]
    polls = materialize(current_revisions(data))
    baselines = polls.groupBy(*source_key).agg(
        F.min(struct("poll_ts", "revision")).alias("baseline")
    )
    fetches = data["workbooks"].selectExpr(
        *source_key,
        "file_id",
        "fetched_at AS poll_ts",
        "struct(file_path, mtime, size_bytes) AS fetched",
    )
    with_last_fetch = asof_join(
        polls.where("revision IS NOT NULL"),
        fetches,
        source_key,
        "poll_ts",
        "fetched",
        "file_id",
    )
    compared = (
        salted_join(
            with_last_fetch, baselines, source_key, spread_by="poll_ts", how="left"
        )
        .where("poll_ts > baseline.poll_ts")
        .withColumn("known", coalesce("fetched", "baseline.revision"))
    )
    reason = """CASE
        WHEN known IS NULL THEN 'new'
        WHEN known.file_path != revision.file_path THEN 'path'
        WHEN known.mtime IS DISTINCT FROM revision.mtime THEN 'mtime'
        WHEN known.size_bytes IS DISTINCT FROM revision.size_bytes THEN 'size'
    END AS reason"""
    return compared.selectExpr(
        "site_id", "poll_ts", "source_name", reason, "revision.*"
    ).where("reason IS NOT NULL")


def feed_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's readiness status, input files and blocking sources at each poll."""
    data = PlantData(spark, data_dir)
    inputs = feed_inputs(
        track_revisions(materialize(current_revisions(data))), data["sheet_specs"]
    )
    return inputs.selectExpr(
        "site_id",
        "poll_ts",
        "feed",
        """CASE WHEN exists(sources, source -> source.revision IS NULL) THEN 'missing'
            WHEN is_steady THEN 'ready' ELSE 'settling' END AS status""",
        "nullif(array_join(filter(sources, source -> NOT source.is_steady).source_name, '|'), '') AS blockers",
        "nullif(array_join(sort_array(array_distinct(sources.revision.file_path)), '|'), '') AS input_paths",
        "array_contains(sources.is_new, true) AS changed",
    )
