"""Explicit schemas for the input tables, and readers for the raw file inbox. Schemas are never inferred."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_extract, substring, xxhash64

from tallyhall import files

SCHEMAS = {
    "wards": "wd21cd string, wd21nm string, line_no bigint",
    "schools": "school_name string, postcode string, ward_name string, ward_code string",
    "school_events": """
        entry_id bigint, programme_id bigint, event_date date, activity string, pupil_count double,
        school_count bigint, school_list string, ward_list string, logged_at timestamp_ntz""",
    "events_by_ward": "programme_id bigint, ward_code string, event_count bigint, in_person bigint, online bigint",
    "volunteers_by_ward": """
        programme_id bigint, ward_code string,
        created bigint, applied bigint, offered bigint, confirmed bigint, rejected bigint""",
    "tickets_by_date": "venue_id bigint, programme_id bigint, event_date date, order_count bigint, ticket_count bigint",
    "volunteer_shifts": """
        team_id bigint, programme_id bigint, week_ending date,
        volunteer_shifts bigint, volunteer_hours bigint, volunteer_event_shifts bigint, volunteer_event_hours bigint,
        cumulative_volunteer_shifts bigint, cumulative_volunteer_hours bigint,
        cumulative_volunteer_event_shifts bigint, cumulative_volunteer_event_hours bigint""",
    "social_weekly": """
        account_id bigint, programme_id bigint, platform string, week_ending date, audience_last bigint,
        engagements_total bigint, audience_gained_total bigint, impressions_total bigint, loaded_at timestamp_ntz""",
    "media_current": """
        article_id bigint, programme_id bigint, news_date timestamp_ntz, news_headline string, outlet string,
        medium string, custom_tags string, uv double, audience_reach double, loaded_at timestamp_ntz""",
    "media_historic": """
        programme_id bigint, news_date timestamp_ntz, outlet string, medium string, news_headline string,
        audience_reach double, custom_tags string, page_ref string""",
    "grant_rows": """
        workbook_id bigint, return_id bigint, programme_id bigint, saved_at timestamp_ntz, sheet string,
        row_no bigint, theme string, metric string,
        period_1 string, period_2 string, period_3 string, period_4 string, notes string""",
    "source_files": """
        file_id bigint, programme_id bigint, file_path string, modified_at timestamp_ntz, file_bytes binary""",
}
RAW_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def derive_file_columns(file_path: Column) -> list[Column]:
    """Derive the ``file_id``, ``programme_id`` and ``file_path`` columns from a file's path.

    The programme comes from a partition directory such as ``programme=7``. Without one, ``programme_id`` is null,
    so the file's overrides or map can never be attributed to another programme.
    """
    programme_id = regexp_extract(
        file_path, r"(?:\A|/)programme(?:_id)?=(-?[0-9]+)/", 1
    )
    return [
        xxhash64(file_path).alias("file_id"),
        programme_id.try_cast("bigint").alias("programme_id"),
        file_path.alias("file_path"),
    ]


def raw_files_as_inbox(raw_df: DataFrame, root: str) -> DataFrame:
    """Convert ``binaryFile`` rows under ``root`` to the ``source_files`` schema, deriving IDs from their paths."""
    file_path = substring(
        "path",
        lit(len(files.qualify_path(raw_df.sparkSession, root)) + 2),
        length("path"),
    )
    return raw_df.select(
        *derive_file_columns(file_path),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Read the inbox from the table ``<path>.parquet`` if it exists, otherwise from the raw files under ``path``."""
    path = path.rstrip("/").removesuffix(".parquet")
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.schema(SCHEMAS["source_files"]).parquet(f"{path}.parquet")
    return raw_files_as_inbox(
        spark.read.load(path, "binaryFile", RAW_FILES_SCHEMA, recursiveFileLookup=True),
        path,
    )
