"""Datasets for the dashboard's labels, charts and hex maps."""

import re
from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.functions import ColumnOrName
from tallyhall.functions.dates import date_label, decimal_year
from tallyhall.functions.numbers import (
    compact_label,
    extract_leading_number,
    format_number_label,
    truncated_sum,
)
from tallyhall.functions.text import short_label
from tallyhall.operators.reshape import melt, pivot_aggregates
from tallyhall.plans.grants import (
    area_metrics,
    clean_metric_sheets,
    filter_latest_workbook_rows,
    period_columns,
)
from tallyhall.plans.inbox import extract_layout_hexes, scan_layouts
from tallyhall.plans.schools import (
    area_coverage,
    count_engagements_by_school,
    aggregate_pupils_by_ward,
    weekly_engagement,
)
from tallyhall.settings import GRANTS, LOG_WARDS, GrantSettings, LogWardSettings
from tallyhall.sources.tables import SCHEMAS, read_inbox

_SHARE_TAGGED = "Share tagged"
# Maps each label column of ``labelled_dates`` to its date style.
_DATE_COLUMNS = {
    "iso_date": "iso",
    "day_month_year": "day_month_year",
    "day_month": "day_month",
    "month_year": "month_year",
    "year_label": "year",
}

_DISTANCE_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "ward_code": pa.string(),
        "distance": pa.int32(),
        "nearest_ward": pa.string(),
    }
)

_WARD_KEYS = ["programme_id", "ward_code"]


# --- Labels ---


def compute_programme_media_figures(current_feed: DataFrame) -> DataFrame:
    """Compute four media KPIs per programme, unpivoted to ``title`` and ``value`` rows."""
    aggregates = current_feed.groupBy("programme_id").agg(
        count("news_headline").alias("articles"),
        truncated_sum("audience_reach").alias("reach"),
        truncated_sum("uv").alias("views"),
        floor(100 * count("custom_tags") / count("*")).alias("tagged"),
    )
    columns_by_title = {
        "Total media": "articles",
        "Total audience reach": "reach",
        "Total unique views": "views",
        _SHARE_TAGGED: "tagged",
    }
    return melt(aggregates, ["programme_id"], columns_by_title)


def labelled_kpis(
    kpis: DataFrame, percent_titles: tuple[str, ...] = (_SHARE_TAGGED,)
) -> DataFrame:
    """Add full and compact labels to each KPI. Titles in ``percent_titles`` get a percent sign on the full label."""
    suffix = when(col("title").isin(*percent_titles), "%").otherwise("")
    return kpis.withColumns(
        {
            "label": format_number_label("value", suffix=suffix),
            "compact_label": compact_label("value"),
        }
    )


def labelled_series(series: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Prepare a time series for charting, with a numeric time axis and tooltip text for each point."""
    return series.select(
        date_col,
        decimal_year(date_col).alias("decimal_year"),
        col(value_col).alias("value"),
        date_label(date_col, "long").alias("date_label"),
        format_number_label(value_col).alias("value_label"),
    )


def labelled_dates(school_events: DataFrame) -> DataFrame:
    """Format each activity log entry's date in every style the dashboard uses."""
    return school_events.select(
        "entry_id",
        *(
            date_label("event_date", style).alias(name)
            for name, style in _DATE_COLUMNS.items()
        ),
    )


def labelled_cells(rows: DataFrame) -> DataFrame:
    """Count each distinct period cell value and format its leading number as a display label."""
    return (
        rows.select(explode(array(*period_columns(rows))).alias("raw_value"))
        .where(isnotnull("raw_value"))
        .groupBy("raw_value")
        .agg(
            count("*").alias("cell_count"),
            extract_leading_number("raw_value").alias("number"),
        )
        .withColumn("label", format_number_label("number"))
    )


def run_labelled_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programme's media KPIs with their display labels."""
    current_feed = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    return labelled_kpis(compute_programme_media_figures(current_feed))


def run_labelled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative pupil engagement series, formatted for charting."""
    school_events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    weeks = weekly_engagement(school_events)
    return labelled_series(weeks, "week_ending", "cumulative_pupil_engagements")


def run_labelled_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date labels to every entry of the activity log."""
    school_events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    return labelled_dates(school_events)


def run_labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each distinct manually entered workbook value."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return labelled_cells(rows)


# --- Hex maps ---


def _neighbours(q: int, r: int) -> list[tuple[int, int]]:
    """Return the six adjacent cells in odd-r offset coordinates (odd rows shifted half a cell to the right)."""
    left = q - 1 + r % 2
    return [
        (q - 1, r),
        (q + 1, r),
        (left, r - 1),
        (left + 1, r - 1),
        (left, r + 1),
        (left + 1, r + 1),
    ]


def _compute_map_distances(hexes: pa.Table) -> pa.Table:
    rows = hexes.to_pylist()
    unvisited = defaultdict(list)
    frontier = []
    for row in rows:
        if row["active"]:
            row.update(distance=0, nearest_ward=row["ward_code"])
            frontier.append(row)
        else:
            unvisited[row["q"], row["r"]].append(row)
    # Sorting the sources by ward code keeps every BFS level in that order, so ties go to the lowest code.
    frontier.sort(key=lambda row: row["ward_code"])
    for current in frontier:
        for neighbour in _neighbours(current["q"], current["r"]):
            for row in unvisited.pop(neighbour, ()):
                row.update(
                    distance=current["distance"] + 1,
                    nearest_ward=current["nearest_ward"],
                )
                frontier.append(row)
    return pa.Table.from_pylist(rows, _DISTANCE_SCHEMA)


def compute_distance_to_active(hexes: DataFrame) -> DataFrame:
    """Compute each hex's ``distance`` to the nearest ``active`` hex on the same map.

    ``nearest_ward`` is that hex's ward code, with ties going to the lowest code. Maps are independent, and each comes
    from one file that has already fit in a task's memory. A local breadth-first search per map therefore needs only
    one shuffle, whereas iterative joins would need one per level.
    """
    maps = hexes.select("file_id", "ward_code", "q", "r", "active").groupBy("file_id")
    return maps.applyInArrow(
        _compute_map_distances, from_arrow_schema(_DISTANCE_SCHEMA)
    )


def _hex_columns() -> list[ColumnOrName]:
    return [
        "file_id",
        "ward_code",
        "name",
        "q",
        "r",
        short_label("name").alias("label"),
    ]


def area_map_table(
    hexes: DataFrame, ward_metrics: DataFrame, value_col: str
) -> DataFrame:
    """Return every hex with a short label and the sum of ``value_col`` for its programme and ward, or null if none."""
    ward_totals = ward_metrics.groupBy(*_WARD_KEYS).agg(F.sum(value_col).alias("value"))
    return hexes.join(ward_totals, _WARD_KEYS, "left").select(*_hex_columns(), "value")


def school_engagement_map(
    hexes: DataFrame, coverage: DataFrame, wards: DataFrame
) -> DataFrame:
    """Join every hex to its official ward's ``area_coverage`` metrics, which are aggregated across all programmes."""
    ward_coverage = coverage.join(
        wards,
        (coverage.ward_code == wards.wd21cd) & (coverage.ward == wards.wd21nm),
        "left_semi",
    )
    return hexes.join(ward_coverage, "ward_code", "left").select(
        *_hex_columns(), "total_engagements", "pupil_engagements", "percent_engaged"
    )


def grant_ward_maps(
    hexes: DataFrame, rows: DataFrame, wards: DataFrame, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Return one row per hex and scheme, with a column per ward theme from the programme's latest workbooks.

    Wards are deduplicated within each sheet in case the ward list was pasted twice.
    """
    theme_columns = {
        re.sub(r"\W+", "_", theme.lower()): theme for theme in grants.ward_themes
    }
    metrics = clean_metric_sheets(
        filter_latest_workbook_rows(rows), grants, keep=["programme_id"]
    )
    ward_totals = (
        area_metrics(
            metrics,
            wards,
            replace(grants, one_row_per_ward=True),
            keep=["programme_id"],
        )
        .groupBy(*_WARD_KEYS, "scheme")
        .agg(*pivot_aggregates("theme", "value", theme_columns, F.sum))
    )
    maps = hexes.withColumn(
        "scheme", explode(lit([scheme.key for scheme in grants.schemes]))
    )
    return maps.join(ward_totals, [*_WARD_KEYS, "scheme"], "left").select(
        "scheme", *_hex_columns(), *theme_columns
    )


def compute_distance_to_activity(hexes: DataFrame, events: DataFrame) -> DataFrame:
    """Count the hops from each hex with coordinates to the nearest ward that held an event; null if unreachable."""
    active_wards = (
        events.where(col("event_count") > 0)
        .select(*_WARD_KEYS)
        .distinct()
        .withColumn("active", lit(True))
    )
    return compute_distance_to_active(
        hexes.dropna(subset=["q", "r"]).join(active_wards, _WARD_KEYS, "left")
    )


def run_area_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put confirmed volunteers on every hex map."""
    inbox = read_inbox(spark, f"{data_dir}/source_files")
    volunteers = spark.read.schema(SCHEMAS["volunteers_by_ward"]).parquet(
        f"{data_dir}/volunteers_by_ward.parquet"
    )
    return area_map_table(
        extract_layout_hexes(scan_layouts(inbox)), volunteers, "confirmed"
    )


def run_school_engagement_map(
    spark: SparkSession, data_dir: str, log_wards: LogWardSettings = LOG_WARDS
) -> DataFrame:
    """Join engagement counts, pupil counts and the percentage of schools engaged to every hex map."""
    inbox = read_inbox(spark, f"{data_dir}/source_files")
    school_events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    coverage = area_coverage(
        count_engagements_by_school(school_events, schools),
        aggregate_pupils_by_ward(school_events, wards, log_wards),
        schools,
        wards,
    )
    return school_engagement_map(
        extract_layout_hexes(scan_layouts(inbox)), coverage, wards
    )


def run_grant_ward_maps(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Join each scheme's applicants, awards and activities to its programme's hex maps."""
    inbox = read_inbox(spark, f"{data_dir}/source_files")
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    return grant_ward_maps(
        extract_layout_hexes(scan_layouts(inbox)), rows, wards, grants
    )


def run_hex_distance_to_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hex's distance to the nearest ward with events, to identify coverage gaps."""
    inbox = read_inbox(spark, f"{data_dir}/source_files")
    events = spark.read.schema(SCHEMAS["events_by_ward"]).parquet(
        f"{data_dir}/events_by_ward.parquet"
    )
    return compute_distance_to_activity(
        extract_layout_hexes(scan_layouts(inbox)), events
    )
