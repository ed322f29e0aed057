"""Social account upserts, headline KPIs and trends, from weekly exports containing duplicate and restated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    regr_slope,
    unix_date,
    when,
    xxhash64,
)

from tallyhall.functions.dates import format_month
from tallyhall.functions.numbers import row_total, total
from tallyhall.operators.ranking import get_latest_rows
from tallyhall.operators.reshape import running_total, explode_rows
from tallyhall.settings import PLATFORMS
from tallyhall.sinks.published import publish_csv, table_folder
from tallyhall.sinks.stored import AppendTable, PartitionedTable
from tallyhall.sources.tables import SCHEMAS
from tallyhall.workspace import run_concurrently, resolve_output_folder

# The latest load takes precedence. The other columns are deterministic tie-breakers for simultaneous loads.
PRECEDENCE_COLUMNS = (
    "loaded_at",
    "impressions_total",
    "engagements_total",
    "audience_last",
    "audience_gained_total",
    "platform",
    "programme_id",
)
_KEYS = ("account_id", "week_ending")

HEADLINE_MEASURES = {
    "Audience last": "audience_last",
    "Total engagements": "engagements_total",
    "Total audience gained": "audience_gained_total",
    "Total impressions": "impressions_total",
}
# A slope smaller than this is rounding noise on a flat series.
_FLAT_TOLERANCE = 1e-9


# --- Deduplication and upsert by account and week ---


def deduplicate_weeks(social: DataFrame) -> DataFrame:
    """Return the latest full row for each account and week, dropping rows with a null ``week_ending``."""
    return get_latest_rows(
        social.filter(isnotnull("week_ending")), _KEYS, PRECEDENCE_COLUMNS
    )


class SocialWeeksTable:
    """Table of ``deduplicate_weeks`` output partitioned by month, with a quarantine for undated rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = PartitionedTable(
            spark, f"{path}/weeks", f"{SCHEMAS['social_weekly']}, month string", "month"
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", SCHEMAS["social_weekly"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, rewriting only the affected month partitions. Idempotent and order-independent.

        The quarantine is append-only and receives only the undated rows it does not already contain.
        """
        undated_rows = batch.filter(isnull("week_ending")).exceptAll(
            self.quarantine.read()
        )
        dated_rows = batch.filter(isnotnull("week_ending")).withColumn(
            "month", format_month("week_ending")
        )
        months = self.table.partitions_of(dated_rows)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(undated_rows, self.quarantine.next_number()),
            lambda: self.table.replace(
                months,
                deduplicate_weeks(dated_rows.unionByName(self.table.read(months))),
            ),
        )

    def read(self) -> DataFrame:
        weeks = self.table.read()
        return weeks.select(*_KEYS, *weeks.drop(*_KEYS, "month").columns)


def run_social_weekly_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the weekly exports into the stored table in the given number of ``batches``, and return the table."""
    table = SocialWeeksTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/social_weeks"
    )
    social = spark.read.schema(SCHEMAS["social_weekly"]).parquet(
        f"{data_dir}/social_weekly.parquet"
    )
    for batch_id in range(batches):
        table.merge(
            social.filter(pmod(xxhash64("loaded_at"), lit(batches)) == batch_id)
        )
    return table.read()


# --- Audiences and engagement ---


def social_headlines(
    social: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Return one row per KPI and one column per platform, using the historically published definitions.

    Rows are not deduplicated, and "Audience last" sums weekly snapshots. In contrast, ``combine_weekly_series``
    uses deduplicated rows and does not sum snapshots across weeks.
    """
    kpi_rows = explode_rows(
        {"title": lit(title)}
        | {
            name: total(when(col("platform") == name, col(measure)))
            for name in platforms
        }
        for title, measure in HEADLINE_MEASURES.items()
    )
    return social.agg(kpi_rows).withColumn("total", row_total(platforms))


def combine_weekly_series(
    weeks: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Build one series per programme from ``deduplicate_weeks`` output, forward-filling each account's audience.

    Snapshots are converted to per-account deltas, which are additive; their running total is the programme's
    audience. This handles missing weeks without a cross join of accounts and weeks.
    """
    account_window = Window.partitionBy("programme_id", "account_id").orderBy(
        "week_ending"
    )
    prev_audience = last("audience_last", ignorenulls=True).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weeks.filter(col("platform").isin(*platforms))
        .withColumn("change", col("audience_last") - coalesce(prev_audience, lit(0)))
        .groupBy("programme_id", "week_ending")
        .agg(
            count("*").alias("accounts_reporting"),
            running_total(total("change"), "week_ending", ["programme_id"]).alias(
                "audience"
            ),
            total("engagements_total").alias("engagements"),
            total("audience_gained_total").alias("audience_gained"),
            total("impressions_total").alias("impressions"),
        )
    )


def fit_audience_trends(weeks: DataFrame, weeks_ahead: int = 13) -> DataFrame:
    """Fit each account's weekly growth by least squares and forecast its audience ``weeks_ahead`` of its last week."""
    week_index = unix_date("week_ending") / 7
    audience = col("audience_last").cast("double")
    slope = regr_slope(audience, week_index)
    return (
        weeks.filter(audience.isNotNull())
        .groupBy("account_id")
        .agg(
            count("*").alias("weeks"),
            F.max("week_ending").alias("last_week"),
            when(F.abs(slope) < _FLAT_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("weekly_growth"),
            (
                avg(audience)
                + slope * (F.max(week_index) - avg(week_index) + weeks_ahead)
            ).alias("forecast"),
        )
    )


def run_social_headlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish four social KPIs per platform and overall."""
    social = spark.read.schema(SCHEMAS["social_weekly"]).parquet(
        f"{data_dir}/social_weekly.parquet"
    )
    report = social_headlines(social)
    return publish_csv(report, table_folder(spark, output_dir, "social_headlines"))


def run_social_weekly_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one weekly series per programme across all its accounts."""
    social = spark.read.schema(SCHEMAS["social_weekly"]).parquet(
        f"{data_dir}/social_weekly.parquet"
    )
    return combine_weekly_series(deduplicate_weeks(social))


def run_social_audience_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each account's audience trend and project it one quarter ahead."""
    social = spark.read.schema(SCHEMAS["social_weekly"]).parquet(
        f"{data_dir}/social_weekly.parquet"
    )
    return fit_audience_trends(deduplicate_weeks(social))
