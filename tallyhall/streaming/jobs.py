"""Eight streaming jobs that update stored tables as log entries, articles, social exports and workbooks arrive.

Entries arrive months late and must still be counted, so no stream has a watermark. Streaming aggregations keep state
the size of their result; the other streams are stateless and read their target table. Checkpoints are stored beside
each table. On restart, Spark replays the unfinished batch with the same batch ID and the replay overwrites the first
attempt, so nothing is lost or counted twice.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyhall import files
from tallyhall.functions.dates import (
    format_month,
    month_start,
    timestamp_ntz_literal,
    week_ending,
)
from tallyhall.functions.numbers import exact_sum, total, truncate_to_int
from tallyhall.operators.name_matching import build_official_ward_names
from tallyhall.operators.reshape import align_measures, explode_items
from tallyhall.plans.grants import clean_metric_sheets
from tallyhall.plans.media import (
    union_feeds,
    explode_region_tags,
    filter_reporting_period,
)
from tallyhall.plans.schools import engagement_measures, aggregate_ward_spellings
from tallyhall.settings import (
    CATCH_UP_TRIGGER,
    GRANTS,
    MEDIA,
    GrantSettings,
    MediaSettings,
    TriggerSettings,
)
from tallyhall.sinks.stored import AppendTable, KeyedTable
from tallyhall.sources.tables import RAW_FILES_SCHEMA, SCHEMAS, raw_files_as_inbox
from tallyhall.sources.workbooks import (
    get_read_outcomes,
    get_read_errors,
    scan_workbooks,
    select_sheet_rows,
)
from tallyhall.workspace import (
    materialise,
    is_local_mode,
    resolve_output_folder,
    get_parallelism,
    temporary_stages,
)

UNKNOWN_WARD = "UNKNOWN"
_WARD_TOTALS_SCHEMA = "ward_code string, month string, mentions bigint, pupils double"
_SPELLS_SCHEMA = (
    "school_name string, first_date date, last_date date, engagements bigint"
)
_VERSION_KEY = ["article_id", "loaded_at"]
_ARTICLE_COLUMNS = [
    *_VERSION_KEY,
    "programme_id",
    "news_date",
    "news_headline",
    "outlet",
    "medium",
    "custom_tags",
]
_ARTICLE_DAYS_SCHEMA = "programme_id bigint, article_id bigint, days array<date>"
_COVERAGE_SCHEMA = "programme_id bigint, event_date date, entries bigint, article_count bigint, first_news timestamp_ntz"


class ReplacedInputError(RuntimeError):
    """Raised when an input file has changed since the stream ingested it."""


def build_source_options(
    spark: SparkSession, source: str, path: str, trigger_settings: TriggerSettings
) -> dict[str, Any]:
    """Build the file stream options for reading ``source`` with the given trigger settings.

    A folder is monitored in place, so files that land in it later are picked up. A single-file table cannot grow: it
    is split once into a landing folder under the job's ``path``, and rejected if it changes after that.
    """
    if not files.is_folder(spark, source):
        single_file = source
        source = f"{path}/landing/{source.rpartition('/')[2]}"
        signature = files.get_file_signature(spark, single_file)
        marker_path = f"{source}/_taken_from"
        if not files.exists(spark, marker_path):
            spark.read.parquet(single_file).repartition(
                trigger_settings.catch_up_batches
            ).write.mode("overwrite").parquet(source)
            files.create_text_file_atomically(spark, marker_path, signature)
        elif files.read_text(spark, marker_path) != signature:
            raise ReplacedInputError(
                f"{single_file} has changed. Deliver into a folder, or choose a new output."
            )
    files_per_trigger = trigger_settings.files_per_trigger
    if not trigger_settings.every:
        backlog = spark.read.load(
            source, "binaryFile", recursiveFileLookup=True
        ).count()
        files_per_trigger = min(
            max(math.ceil(backlog / trigger_settings.catch_up_batches), 1),
            files_per_trigger,
        )
    # By default Spark would skip a file that lands with a modification time over a week behind the newest.
    return {
        "path": source,
        "maxFilesPerTrigger": files_per_trigger,
        "maxFileAge": "36500d",
    }


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit shuffle partitions in local mode, unless they are explicitly configured.

    A stream keeps the partition count it starts with, and Spark's default is far too high for one machine.
    """
    config_key = "spark.sql.shuffle.partitions"
    should_override = is_local_mode(spark) and spark.conf.get(config_key, None) is None
    if should_override:
        spark.conf.set(config_key, get_parallelism(spark))
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(config_key)


# --- Schools ---


def run_stream_weekly_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = CATCH_UP_TRIGGER,
    late_after_days: int = 14,
) -> DataFrame:
    """Maintain engagement totals and late entry counts per programme and Friday-ending week."""
    path = f"{resolve_output_folder(spark, output_dir)}/stream_weekly_engagement"
    event_options = build_source_options(
        spark, f"{data_dir}/school_events.parquet", path, trigger_settings
    )
    events = (
        spark.readStream.schema(SCHEMAS["school_events"])
        .format("parquet")
        .load(**event_options)
    )

    is_late = datediff(col("logged_at").cast("date"), "event_date") > late_after_days
    measures = {
        "entries": count("*"),
        "late_entries": count_if(is_late),
    } | engagement_measures()
    weekly_totals = (
        events.filter(isnotnull("event_date"))
        .groupBy("programme_id", week_ending("event_date").alias("week_ending"))
        .agg(*(aggregate.alias(name) for name, aggregate in measures.items()))
    )

    table = KeyedTable(
        spark, f"{path}/table", weekly_totals.schema, ["programme_id", "week_ending"]
    )
    writer = (
        weekly_totals.writeStream.outputMode("update")
        .foreachBatch(table.upsert)
        .trigger(**trigger_settings.trigger)
    )
    with _limit_state_partitions(spark):
        query = writer.start(checkpointLocation=f"{path}/checkpoint")
    query.awaitTermination()
    return table.read()


def run_stream_ward_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = CATCH_UP_TRIGGER,
    min_score: float = 90,
) -> DataFrame:
    """Maintain mention and pupil totals per ward and month; matches below ``min_score`` count as an unknown ward.

    Each batch fuzzy-matches its distinct spellings once and adds its sums to the stored totals. Pupil totals are stored
    unrounded and truncated only in the returned result.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stream_ward_engagement"
    event_options = build_source_options(
        spark, f"{data_dir}/school_events.parquet", path, trigger_settings
    )
    events = (
        spark.readStream.schema(SCHEMAS["school_events"])
        .format("parquet")
        .load(**event_options)
    )
    ward_names = build_official_ward_names(
        spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    )
    table = KeyedTable(
        spark, f"{path}/table", _WARD_TOTALS_SCHEMA, ["ward_code", "month"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spellings = aggregate_ward_spellings(
            batch_df.filter(isnotnull("event_date")),
            [month_start("event_date").alias("month")],
        )
        monthly_totals = collect_list(struct("month", "mentions", "pupils")).alias(
            "months"
        )
        ward_code = when(col("score") >= min_score, col("code")).otherwise(UNKNOWN_WARD)
        sums = F.sum("mentions").alias("mentions"), exact_sum("pupils").alias("pupils")
        with temporary_stages(spark):
            totals = (
                ward_names.nearest(
                    spellings.groupBy("raw_ward", "key").agg(monthly_totals)
                )
                .select(ward_code.alias("ward_code"), inline("months"))
                .withColumns({"month": format_month("month"), "changed": lit(True)})
                .unionByName(table.read(before=batch_id), allowMissingColumns=True)
                .groupBy("ward_code", "month")
                .agg(*sums, F.max("changed").alias("changed"))
            )
            table.upsert(totals.filter(col("changed")), batch_id)

    writer = events.writeStream.foreachBatch(upsert_batch).trigger(
        **trigger_settings.trigger
    )
    with _limit_state_partitions(spark):
        query = writer.start(checkpointLocation=f"{path}/checkpoint")
    query.awaitTermination()
    return (
        table.read()
        .withColumn("pupil_engagements", truncate_to_int("pupils"))
        .drop("pupils")
    )


def merge_spells(spells: DataFrame, gap_days: int) -> DataFrame:
    """Merge each school's spells (date intervals) that overlap or are at most ``gap_days`` apart.

    A school has at most one row per day.
    """
    school_window = Window.partitionBy("school_name").orderBy("first_date", "last_date")
    previous_max_date = F.max("last_date").over(
        school_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn("opens", datediff("first_date", previous_max_date) > gap_days)
        .withColumn("spell", count_if("opens").over(school_window))
        .groupBy("school_name", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("engagements").alias("engagements"),
        )
        .drop("spell")
    )


def run_stream_school_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = CATCH_UP_TRIGGER,
    gap_days: int = 28,
) -> DataFrame:
    """Sessionise each school's events into spells of continuous contact; a late entry may merge two spells of any age.

    The stored spells are the only state: each batch merges its daily counts into the existing spells of its schools.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stream_school_spells"
    event_options = build_source_options(
        spark, f"{data_dir}/school_events.parquet", path, trigger_settings
    )
    events = (
        spark.readStream.schema(SCHEMAS["school_events"])
        .format("parquet")
        .load(**event_options)
    )
    table = KeyedTable(spark, f"{path}/table", _SPELLS_SCHEMA, ["school_name"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        mentions = explode_items(
            batch_df.filter(isnotnull("event_date")), "school_list", "school_name"
        )
        event_date = col("event_date")
        by_day = mentions.groupBy(
            "school_name", event_date.alias("first_date"), event_date.alias("last_date")
        )
        with temporary_stages(spark):
            daily_counts = materialise(by_day.agg(count("*").alias("engagements")))
            existing_spells = table.read(before=batch_id, matching=daily_counts)
            table.upsert(
                merge_spells(daily_counts.unionByName(existing_spells), gap_days),
                batch_id,
            )

    writer = events.writeStream.foreachBatch(upsert_batch).trigger(
        **trigger_settings.trigger
    )
    with _limit_state_partitions(spark):
        query = writer.start(checkpointLocation=f"{path}/checkpoint")
    query.awaitTermination()
    return table.read()


# --- Media ---


def run_stream_media_monthly_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = CATCH_UP_TRIGGER,
    media_settings: MediaSettings = MEDIA,
) -> DataFrame:
    """Maintain region tag counts per programme and month across the current and historic feeds."""
    path = f"{resolve_output_folder(spark, output_dir)}/stream_media_monthly_tags"
    current_options = build_source_options(
        spark, f"{data_dir}/media_current.parquet", path, trigger_settings
    )
    current = (
        spark.readStream.schema(SCHEMAS["media_current"])
        .format("parquet")
        .load(**current_options)
    )
    historic_options = build_source_options(
        spark, f"{data_dir}/media_historic.parquet", path, trigger_settings
    )
    historic = (
        spark.readStream.schema(SCHEMAS["media_historic"])
        .format("parquet")
        .load(**historic_options)
    )

    tag_counts = (
        explode_region_tags(
            filter_reporting_period(union_feeds(current, historic), media_settings),
            media_settings,
        )
        .groupBy("programme_id", month_start("news_date").alias("month"), "region")
        .agg(count("*").alias("tag_count"))
        .withColumn("month", format_month("month"))
    )

    table = KeyedTable(
        spark, f"{path}/table", tag_counts.schema, ["programme_id", "month", "region"]
    )
    writer = (
        tag_counts.writeStream.outputMode("update")
        .foreachBatch(table.upsert)
        .trigger(**trigger_settings.trigger)
    )
    with _limit_state_partitions(spark):
        query = writer.start(checkpointLocation=f"{path}/checkpoint")
    query.awaitTermination()
    return table.read()


def run_stream_media_distinct_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append each article version exactly once, deduplicating redeliveries however late they arrive.

    The table is partitioned by load month, then batch ID. A batch lists and reads only its own load months, so neither
    stream state nor the work per batch grows with the table. Duplicates are dropped map-side before the shuffle.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stream_media_distinct_articles"
    current_options = build_source_options(
        spark, f"{data_dir}/media_current.parquet", path, trigger_settings
    )
    current = (
        spark.readStream.schema(SCHEMAS["media_current"])
        .format("parquet")
        .load(**current_options)
    )
    versions = current.select(
        *_ARTICLE_COLUMNS, format_month("loaded_at").alias("load_month")
    )
    table_path = f"{path}/table"
    schema = StructType([*versions.schema, StructField("batch", LongType())])
    spark.createDataFrame([], schema).limit(0).write.mode("ignore").partitionBy(
        "load_month", "batch"
    ).parquet(table_path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        months, min_loaded_at = batch_df.agg(
            collect_set("load_month"), F.min("loaded_at")
        ).first()
        existing_partitions = {f"load_month={month}" for month in months}.intersection(
            files.list_directory(spark, table_path)
        )
        new_versions = batch_df.distinct()
        if existing_partitions:
            stored = (
                spark.read.schema(schema)
                .option("basePath", table_path)
                .parquet(*(f"{table_path}/{name}" for name in existing_partitions))
            )
            existing_versions = stored.filter(
                (col("batch") < batch_id)
                & (col("loaded_at") >= timestamp_ntz_literal(min_loaded_at))
            )
            new_versions = new_versions.join(
                existing_versions, _VERSION_KEY, "left_anti"
            )
        (
            new_versions.withColumn("batch", lit(batch_id))
            .hint("rebalance", "load_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_month", "batch")
            .parquet(table_path)
        )

    writer = versions.writeStream.foreachBatch(append_batch).trigger(
        **trigger_settings.trigger
    )
    with _limit_state_partitions(spark):
        query = writer.start(checkpointLocation=f"{path}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table_path).select(*_ARTICLE_COLUMNS)


def run_stream_event_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = CATCH_UP_TRIGGER,
    window_days: int = 7,
) -> DataFrame:
    """Maintain distinct article counts per programme and event date, over ``window_days`` days starting on that date.

    A state table holds the publication dates seen for each programme and article. A batch counts an article only for
    the event dates it newly covers, and upserts only the changed rows. Entries are never joined to articles, and
    either may arrive first.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stream_event_coverage"
    event_options = build_source_options(
        spark, f"{data_dir}/school_events.parquet", path, trigger_settings
    )
    events = (
        spark.readStream.schema(SCHEMAS["school_events"])
        .format("parquet")
        .load(**event_options)
    )
    current_options = build_source_options(
        spark, f"{data_dir}/media_current.parquet", path, trigger_settings
    )
    current = (
        spark.readStream.schema(SCHEMAS["media_current"])
        .format("parquet")
        .load(**current_options)
    )
    article_key = ["programme_id", "article_id"]
    day_key = ["programme_id", "event_date"]
    events_and_articles = events.select(*day_key).unionByName(
        current.select(*article_key, "news_date"), allowMissingColumns=True
    )
    state_table = KeyedTable(
        spark,
        f"{path}/sightings",
        _ARTICLE_DAYS_SCHEMA,
        article_key,
        sorted_by="article_id",
    )
    table = KeyedTable(spark, f"{path}/table", _COVERAGE_SCHEMA, day_key)

    def get_covered_dates(news_day: Column) -> Column:
        return array(*(date_sub(news_day, offset) for offset in range(window_days)))

    def aggregate_measure(name: str) -> Column:
        return F.min(name) if name == "first_news" else total(name)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        news = batch_df.filter(isnotnull("news_date")).withColumn(
            "news_day", col("news_date").cast("date")
        )
        article_dates = news.groupBy(*article_key).agg(
            collect_set("news_day").alias("seen")
        )
        with temporary_stages(spark):
            changed_articles = materialise(
                article_dates.join(
                    state_table.read(before=batch_id, matching=article_dates),
                    article_key,
                    "left",
                )
                .withColumn("known", coalesce("days", array()))
                .select(
                    *article_key, "known", array_union("known", "seen").alias("days")
                )
                .filter(size("days") > size("known"))
            )
            covered_dates, previous_dates = (
                flatten(transform(column, get_covered_dates))
                for column in ("days", "known")
            )
            article_deltas = changed_articles.select(
                "programme_id",
                explode(array_except(covered_dates, previous_dates)),
                lit(1),
            )
            entry_deltas = batch_df.filter(isnotnull("event_date")).select(
                *day_key, lit(1).alias("entries")
            )
            earliest_news = (
                news.groupBy("programme_id", "news_day")
                .agg(F.min("news_date").alias("first_news"))
                .select(
                    "programme_id",
                    explode(get_covered_dates(col("news_day"))).alias("event_date"),
                    "first_news",
                )
            )
            deltas = materialise(
                align_measures(
                    [
                        entry_deltas,
                        article_deltas.toDF(*day_key, "article_count"),
                        earliest_news,
                    ],
                    day_key,
                    aggregate_measure,
                )
            )
            table.upsert(
                align_measures(
                    [deltas, table.read(before=batch_id, matching=deltas)],
                    day_key,
                    aggregate_measure,
                ),
                batch_id,
            )
            state_table.upsert(changed_articles, batch_id)

    writer = events_and_articles.writeStream.foreachBatch(upsert_batch).trigger(
        **trigger_settings.trigger
    )
    with _limit_state_partitions(spark):
        query = writer.start(checkpointLocation=f"{path}/checkpoint")
    query.awaitTermination()
    return table.read().filter(col("entries") > 0)


# --- Social accounts ---


def run_stream_social_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each account's latest audience, first week and peak audience.

    A restatement of the latest week updates the latest audience; late data for an earlier week does not.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stream_social_latest"
    social_options = build_source_options(
        spark, f"{data_dir}/social_weekly.parquet", path, trigger_settings
    )
    social = (
        spark.readStream.schema(SCHEMAS["social_weekly"])
        .format("parquet")
        .load(**social_options)
    )

    latest_record = F.max(
        struct("week_ending", "loaded_at", "audience_last", "platform")
    )
    accounts = (
        social.dropna(subset=["week_ending", "audience_last"])
        .groupBy("account_id")
        .agg(
            latest_record.platform.alias("platform"),
            latest_record.week_ending.alias("week_ending"),
            latest_record.audience_last.alias("audience"),
            F.min("week_ending").alias("first_week"),
            F.max("audience_last").alias("peak_audience"),
        )
    )

    table = KeyedTable(spark, f"{path}/table", accounts.schema, ["account_id"])
    writer = (
        accounts.writeStream.outputMode("update")
        .foreachBatch(table.upsert)
        .trigger(**trigger_settings.trigger)
    )
    with _limit_state_partitions(spark):
        query = writer.start(checkpointLocation=f"{path}/checkpoint")
    query.awaitTermination()
    return table.read()


# --- Grant workbooks ---


def build_intake_log(outcomes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per workbook file with its read status and a summary of its cleaned rows."""
    return (
        outcomes.unionByName(
            metrics.withColumnRenamed("workbook_id", "file_id"),
            allowMissingColumns=True,
        )
        .groupBy("file_id")
        .agg(
            F.max("programme_id").alias("programme_id"),
            when(bool_or(col("outcome") == "unreadable"), "unreadable")
            .otherwise("loaded")
            .alias("status"),
            size(collect_set("scheme")).cast("bigint").alias("scheme_count"),
            count("scheme").alias("row_count"),
            total("total").alias("total_sum"),
        )
    )


def run_stream_workbook_inbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = CATCH_UP_TRIGGER,
    grant_settings: GrantSettings = GRANTS,
) -> DataFrame:
    """Ingest workbooks as they land in the inbox, and return the intake log.

    A workbook's cleaned rows are appended to ``metrics``, its read errors to ``quarantine`` and a summary to ``log``.
    The log is written last, so any file it lists has been fully ingested.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stream_workbook_inbox"
    source_root = f"{data_dir}/source_files"
    if files.exists(spark, f"{source_root}.parquet"):
        source_options = build_source_options(
            spark, f"{source_root}.parquet", path, trigger_settings
        )
        inbox = (
            spark.readStream.schema(SCHEMAS["source_files"])
            .format("parquet")
            .load(**source_options)
        )
    else:
        source_options = build_source_options(
            spark, source_root, path, trigger_settings
        )
        raw_files = (
            spark.readStream.schema(RAW_FILES_SCHEMA)
            .format("binaryFile")
            .load(**source_options, recursiveFileLookup=True)
        )
        inbox = raw_files_as_inbox(raw_files, source_root)

    def build_outputs(scan_df: DataFrame) -> dict[str, DataFrame]:
        metrics = clean_metric_sheets(select_sheet_rows(scan_df), grant_settings)
        read_errors = get_read_errors(scan_df).hint("rebalance")
        return {
            "metrics": metrics,
            "quarantine": read_errors,
            "log": build_intake_log(get_read_outcomes(scan_df), metrics),
        }

    scanned_workbooks = scan_workbooks(inbox, grant_settings.sheets)
    tables = {
        name: AppendTable(spark, f"{path}/{name}", df.schema)
        for name, df in build_outputs(scanned_workbooks).items()
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark):
            for name, df in build_outputs(materialise(batch_df)).items():
                tables[name].append(df, batch_id)

    writer = scanned_workbooks.writeStream.foreachBatch(append_batch).trigger(
        **trigger_settings.trigger
    )
    with _limit_state_partitions(spark):
        query = writer.start(checkpointLocation=f"{path}/checkpoint")
    query.awaitTermination()
    return tables["log"].read()
