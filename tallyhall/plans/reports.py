"""Jobs that publish multiple tables: the programme, grant and diversity reports.

Inputs are read once per run and independent tables are written concurrently. A report's tables are replaced
atomically, so an interrupted job can be recovered by rerunning it.
"""

import json
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from tallyhall import files
from tallyhall.functions.numbers import total
from tallyhall.functions.text import theme_slug
from tallyhall.operators.reshape import align_measures
from tallyhall.plans.grants import (
    STRAND_KEYS,
    applied_vs_funded,
    area_metrics,
    clean_metric_sheets,
    publish_by_theme,
    publish_strand_summaries,
    strand_summary,
    theme_tables,
)
from tallyhall.plans.inbox import read_metrics
from tallyhall.plans.media import (
    run_media_by_medium,
    run_media_headlines,
    run_media_monthly_tags,
)
from tallyhall.plans.programme import (
    run_event_headlines,
    run_volunteer_headlines,
    run_volunteers_by_area,
)
from tallyhall.plans.schools import (
    area_coverage,
    count_engagements_by_school,
    aggregate_pupils_by_ward,
    run_area_coverage,
    run_engagement_headlines,
    run_entity_engagement_counts,
    run_weekly_engagement,
)
from tallyhall.plans.social import run_social_headlines
from tallyhall.settings import (
    AS_OF,
    GRANTS,
    MANUAL_FIGURES,
    LOG_WARDS,
    MEDIA,
    GrantSettings,
    ManualFigures,
    LogWardSettings,
    MediaSettings,
    parse_settings,
)
from tallyhall.sinks.published import publish_csv, publish_atomically, table_folder
from tallyhall.sources.tables import SCHEMAS
from tallyhall.workspace import (
    run_concurrently,
    materialise,
    materialise_partitioned,
    resolve_output_folder,
    repartition_by_rows,
    temporary_stages,
)

# The column summed as each table's checksum, for quick comparison between publications.
CHECK_COLUMNS = {
    "event_headlines": "tickets_sold",
    "weekly_engagement": "pupil_engagements",
    "entity_engagement_counts": "count_of_engagements",
    "area_coverage": "pupil_engagements",
    "engagement_headlines": "pupils_without_ward",
    "volunteers_by_area": "confirmed",
    "volunteer_headlines": "value",
    "media_by_medium": "article_count",
    "media_monthly_tags": "total",
    "media_headlines": "value",
    "social_headlines": "total",
}


# --- Programme report ---


def _build_checksum_row(name: str, df: DataFrame) -> DataFrame:
    checksum = total(CHECK_COLUMNS[name])
    return df.agg(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        checksum.alias("check_sum"),
    )


def _publish_programme_tables(
    spark: SparkSession,
    data_dir: str,
    hand_set: ManualFigures,
    media: MediaSettings,
    as_of: date,
    log_wards: LogWardSettings,
    output: str,
) -> DataFrame:
    job_args = (spark, data_dir, output)

    def publish_school_tables() -> dict[str, DataFrame]:
        by_school = run_entity_engagement_counts(*job_args)
        coverage = run_area_coverage(*job_args, log_wards, by_school)
        headlines = run_engagement_headlines(
            *job_args, hand_set, as_of, log_wards, by_school, coverage
        )
        return {
            "entity_engagement_counts": by_school,
            "area_coverage": coverage,
            "engagement_headlines": headlines,
        }

    def publish_media_tables() -> dict[str, DataFrame]:
        monthly = run_media_monthly_tags(*job_args, media)
        return {
            "media_monthly_tags": monthly,
            "media_headlines": run_media_headlines(*job_args, hand_set, media, monthly),
        }

    published = run_concurrently(
        spark,
        publish_school_tables,
        publish_media_tables,
        lambda: {"media_by_medium": run_media_by_medium(*job_args, media)},
        lambda: {"weekly_engagement": run_weekly_engagement(*job_args)},
        lambda: {"event_headlines": run_event_headlines(*job_args, hand_set)},
        lambda: {"volunteers_by_area": run_volunteers_by_area(*job_args)},
        lambda: {"volunteer_headlines": run_volunteer_headlines(*job_args, hand_set)},
        lambda: {"social_headlines": run_social_headlines(*job_args)},
    )
    checksum_rows = (
        _build_checksum_row(name, df)
        for tables in published
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, checksum_rows)


def run_programme_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hand_set: ManualFigures = MANUAL_FIGURES,
    media: MediaSettings = MEDIA,
    as_of: date = AS_OF,
    log_wards: LogWardSettings = LOG_WARDS,
) -> DataFrame:
    """Publish all eleven programme tables and return the row count and checksum of each published table."""
    publish = partial(
        _publish_programme_tables, spark, data_dir, hand_set, media, as_of, log_wards
    )
    return publish_atomically(
        spark, resolve_output_folder(spark, output_dir), CHECK_COLUMNS, publish
    )


# --- Grant and diversity reports ---


class _ReportRows(NamedTuple):
    """All cleaned rows, plus an input for each theme type. Inputs may include other themes, which reports ignore."""

    every: DataFrame
    ordinary: DataFrame
    ward: DataFrame
    diversity: DataFrame
    row_count: int | None = None


def _materialize_by_theme_kind(
    metrics: DataFrame, grants: GrantSettings
) -> _ReportRows:
    """Materialise and count the cleaned rows once, partitioned so that each report reads only its own themes."""
    partitioned, row_count = materialise_partitioned(
        metrics,
        is_ward=col("theme").isin(list(grants.ward_themes)),
        is_diversity=col("theme").isin(grants.staged_diversity_themes),
    )
    is_ward = col("is_ward")
    is_diversity = col("is_diversity")
    # An input split containing only diversity rows has too many distinct labels for map-side aggregation.
    diversity_rows = repartition_by_rows(
        partitioned.filter(is_diversity), row_count, *STRAND_KEYS, "metric"
    )
    return _ReportRows(
        partitioned,
        partitioned.filter(~is_ward & ~is_diversity),
        partitioned.filter(is_ward),
        diversity_rows,
        row_count,
    )


def _build_check_rows(
    df: DataFrame, report_name: str, value: Column, counted: bool = True
) -> DataFrame:
    return df.select(
        "workbook_id",
        lit(report_name).alias("report"),
        lit(int(counted)).alias("row_count"),
        value.cast("double").alias("value_sum"),
    )


def _grant_table_names(grants: GrantSettings) -> list[str]:
    return [
        "theme_tables",
        "area_metrics",
        *(f"{strand}_summary" for strand in grants.strands),
    ]


def _publish_grant_tables(
    rows: _ReportRows,
    wards: DataFrame,
    output: str,
    grants: GrantSettings,
    theme_check: str = "value",
) -> DataFrame:
    """Publish theme tables, ward tables and strand summaries, and return checksum inputs for each published row."""
    spark = wards.sparkSession
    row_count = rows.row_count
    table_path = partial(table_folder, spark, output)
    themes, areas, strands = run_concurrently(
        spark,
        lambda: publish_by_theme(
            theme_tables(rows.ordinary, grants, row_count), table_path("theme_tables")
        ),
        lambda: publish_by_theme(
            area_metrics(rows.ward, wards, grants), table_path("area_metrics")
        ),
        lambda: publish_strand_summaries(
            materialise(strand_summary(rows.every, grants, row_count)), output, grants
        ),
    )
    check_rows = _build_check_rows(themes, "theme_tables", col(theme_check)).union(
        _build_check_rows(areas, "area_metrics", col("value"))
    )
    # All strand summaries have the same rows, so only the first contributes to the row count.
    for index, (strand, summary) in enumerate(strands.items()):
        check_rows = check_rows.union(
            _build_check_rows(
                summary, "strand_summary", col(f"total_{strand}"), counted=index == 0
            )
        )
    return check_rows


def publish_grant_report(
    spark: SparkSession,
    workbooks_path: str,
    wards_path: str,
    output: str,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish theme tables, ward tables and strand summaries, and return row counts and sums per file and report.

    ``workbooks_path`` is a folder of XLSX files or the inbox table.
    """
    metrics = read_metrics(spark, workbooks_path, output, grants)
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(wards_path)

    def publish(staging_dir: str) -> DataFrame:
        rows = _ReportRows(
            every=metrics, ordinary=metrics, ward=metrics, diversity=metrics
        )
        check_rows = _publish_grant_tables(rows, wards, staging_dir, grants)
        return check_rows.groupBy(col("workbook_id").alias("file_id"), "report").agg(
            F.sum("row_count").alias("row_count"), F.sum("value_sum").alias("value_sum")
        )

    return publish_atomically(spark, output, _grant_table_names(grants), publish)


def publish_diversity_report(
    spark: SparkSession,
    workbooks_path: str,
    output: str,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish applied and funded counts per strand and theme, and return the published rows.

    ``workbooks_path`` is a folder of XLSX files or the inbox table. The ``diversity`` output contains no scheme names.
    The quarantine list written alongside it names missing sheets, contains no figures, and is not for publication.
    """
    report = applied_vs_funded(
        read_metrics(spark, workbooks_path, output, grants), grants
    ).select(
        col("workbook_id").alias("file_id"),
        "strand",
        "theme",
        "metric",
        theme_slug("theme").alias("theme_slug"),
        "applied",
        "funded",
    )
    return publish_by_theme(report, table_folder(spark, output, "diversity"), "strand")


def run_grant_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish the full grant report from the workbooks in the inbox."""
    output = resolve_output_folder(spark, output_dir)
    return publish_grant_report(
        spark, f"{data_dir}/source_files", f"{data_dir}/wards.parquet", output, grants
    )


def run_diversity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish the full diversity report from the workbooks in the inbox."""
    return publish_diversity_report(
        spark,
        f"{data_dir}/source_files",
        resolve_output_folder(spark, output_dir),
        grants,
    )


# --- Reports with alternative settings ---


def run_configured_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_path: str | None = None,
) -> DataFrame:
    """Publish the grant, diversity and coverage reports using a settings file, and return row counts and checksums.

    Defaults to the bundled ``corrected_figures.json``, which prevents double counting, keeps unfunded groups and
    rejects low-scoring ward matches. A file containing ``{}`` produces the standard reports.
    """
    default_file = resources.files("tallyhall") / "corrected_figures.json"
    settings_json = (
        files.read_text(spark, settings_path)
        if settings_path
        else default_file.read_text("utf-8")
    )
    settings = parse_settings(json.loads(settings_json))
    grants = settings.get("grants", GRANTS)
    log_wards = settings.get("log_wards", LOG_WARDS)

    grant_rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    metrics = clean_metric_sheets(grant_rows, grants)

    def publish(staging_dir: str) -> DataFrame:
        with temporary_stages(spark):
            cleaned = _materialize_by_theme_kind(metrics, grants)
            diversity_counts = applied_vs_funded(cleaned.diversity, grants)
            check_rows, diversity, coverage = run_concurrently(
                spark,
                lambda: _publish_grant_tables(
                    cleaned, wards, staging_dir, grants, theme_check="row_total"
                ),
                lambda: publish_by_theme(
                    diversity_counts, f"{staging_dir}/applied_vs_funded", "strand"
                ),
                lambda: run_area_coverage(
                    spark, data_dir, staging_dir, log_wards
                ).withColumn("workbook_id", lit(None)),
            )
        return (
            check_rows.union(
                _build_check_rows(
                    diversity, "applied_vs_funded", col("applied") + col("funded")
                )
            )
            .union(
                _build_check_rows(coverage, "area_coverage", col("pupil_engagements"))
            )
            .groupBy(
                "report",
                coalesce(col("workbook_id").cast("string"), lit("all")).alias("unit"),
            )
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("value_sum").alias("check_sum"),
            )
        )

    table_names = [*_grant_table_names(grants), "applied_vs_funded", "area_coverage"]
    return publish_atomically(
        spark, resolve_output_folder(spark, output_dir), table_names, publish
    )


def run_ward_scorer_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
    log_wards: LogWardSettings = LOG_WARDS,
) -> DataFrame:
    """Publish both ward reports using the weighted scorer, and return per-ward differences from the default scorer."""
    grant_rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    metrics = clean_metric_sheets(grant_rows, grants)
    output = resolve_output_folder(spark, output_dir)

    def publish_weighted_areas() -> DataFrame:
        areas = area_metrics(metrics, wards, replace(grants, ward_scorer="weighted"))
        return publish_by_theme(areas, table_folder(spark, output, "area_metrics"))

    def publish_weighted_coverage() -> DataFrame:
        ward_pupils = materialise(
            aggregate_pupils_by_ward(
                events, wards, replace(log_wards, scorer="weighted")
            )
        )
        coverage = area_coverage(
            count_engagements_by_school(events, schools), ward_pupils, schools, wards
        )
        publish_csv(
            coverage.orderBy("ward_code", "ward"),
            table_folder(spark, output, "area_coverage"),
        )
        return ward_pupils

    default_areas, default_pupils, weighted_areas, weighted_pupils = run_concurrently(
        spark,
        lambda: area_metrics(metrics, wards, replace(grants, ward_scorer="edits")),
        lambda: aggregate_pupils_by_ward(
            events, wards, replace(log_wards, scorer="edits")
        ),
        publish_weighted_areas,
        publish_weighted_coverage,
    )

    def build_measures(
        variant: str, areas: DataFrame, ward_pupils: DataFrame
    ) -> DataFrame:
        theme_rows = areas.select("ward_code", "theme", lit(1), "value")
        pupil_rows = ward_pupils.select(
            "ward_code", lit("pupil_engagements"), "mentions", "pupil_engagements"
        )
        return theme_rows.union(pupil_rows).toDF(
            "ward_code", "measure", f"{variant}_matches", f"{variant}_value"
        )

    measure = explode(lit([*grants.ward_themes, "pupil_engagements"]))
    all_keys = wards.select(col("wd21cd").alias("ward_code"), measure.alias("measure"))
    variants = [
        build_measures("default", default_areas, default_pupils),
        build_measures("weighted", weighted_areas, weighted_pupils),
    ]
    return (
        align_measures([all_keys, *variants], ["ward_code", "measure"])
        .select(
            "ward_code",
            "measure",
            "default_matches",
            "weighted_matches",
            "default_value",
            "weighted_value",
        )
        .withColumn("difference", col("weighted_value") - col("default_value"))
    )
