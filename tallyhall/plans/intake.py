"""Load delivered CSV and TSV files into typed tables, with an audit trail for every file and record.

A load writes one ``<kind>.parquet`` table per feed, so the reports can use its output as their data folder. It also
writes a file manifest and a quarantine table of invalid records. All outputs are replaced together or not at all.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_part,
    hour,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    minute,
    struct,
    substring_index,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhall import files
from tallyhall.functions.numbers import finite_or_null, row_total, total
from tallyhall.operators.reshape import align_measures, explode_rows
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.settings import EXTRACTS, PLATFORMS, Feed, PathTemplate
from tallyhall.sinks.published import OVERWRITE_OPTIONS, Publication
from tallyhall.sources.deliveries import (
    FILE_METADATA_COLUMNS,
    Deliveries,
    select_feed_rows,
    build_feed_schema,
    load_folder_deliveries,
    load_inbox_deliveries,
    outcome,
    parse_records,
)
from tallyhall.sources.folders import list_files
from tallyhall.sources.tables import SCHEMAS, read_inbox
from tallyhall.workspace import (
    run_concurrently,
    materialise,
    materialise_with_aggregates,
    resolve_output_folder,
    temporary_stages,
)

PROGRAMME_INPUTS = tuple(
    name for name in SCHEMAS if name not in ("grant_rows", "source_files")
)
_ANY_FILE_PATHS = (PathTemplate("**/*.{format}"),)
_KNOWN_PLATFORM = {"platform": (*PLATFORMS, "all")}
_SOCIAL_FILE_PATHS = (
    PathTemplate("**/platform={platform}/**/*.{format}"),
    PathTemplate(
        "**/{platform}{rest}.{format}", _KNOWN_PLATFORM | {"rest": "(?:[-_. ][^/]*)?"}
    ),
    PathTemplate("**/{platform}/**/*.{format}", _KNOWN_PLATFORM),
)
# Non-data files and empty files do not fail a full-table load.
_IGNORABLE_REASONS = ("unknown_path", "no_header")
_COUNT_COLUMNS = ("stored_rows", "quarantined_rows")
_log = logging.getLogger(__name__)


class LoadRejectedError(ValueError):
    """Raised when a full-table load would lose or misread data. No table is replaced."""


class LoadResult(NamedTuple):
    """The ``tables`` keyed by kind, the ``manifest`` (one row per file) and the ``quarantine`` (one per bad record)."""

    tables: dict[str, DataFrame]
    manifest: DataFrame
    quarantine: DataFrame


# --- Generic feed loading ---


def prepare_load(deliveries: Deliveries, feeds: Sequence[Feed]) -> LoadResult:
    """Parse each accepted file once. A file found to be corrupt during parsing is rejected with all its records."""
    records, metrics = materialise_with_aggregates(
        parse_records(deliveries.blocks, feeds), faults=count("fault")
    )
    file_stats = materialise(
        records.groupBy("file_id").agg(
            F.min("fault").alias("later_fault"),
            count_if(col("status") == "ok").alias("stored_rows"),
            count_if(col("status") != "ok").alias("quarantined_rows"),
        )
    )
    if metrics["faults"]:
        corrupt_files = file_stats.filter(isnotnull("later_fault")).select(
            "file_id", "later_fault"
        )
        flagged = broadcast_or_salted_join(
            records,
            corrupt_files,
            ["file_id"],
            struct("block_start", "record_no"),
            "left",
        )
        records = flagged.filter(isnull("later_fault"))
    fault = coalesce("fault", "later_fault")
    manifest = deliveries.manifest.join(file_stats, "file_id", "left").select(
        *FILE_METADATA_COLUMNS,
        "kind",
        outcome(fault).alias("outcome"),
        *(fault[name].alias(name) for name in ("problem", "reason")),
        "header",
        *(
            zeroifnull(when(fault.isNull(), col(name))).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )
    quarantine = (
        records.filter(col("status") != "ok").drop("rows", "fault").hint("rebalance")
    )
    return LoadResult(
        {feed.kind: select_feed_rows(records, feed) for feed in feeds},
        manifest,
        quarantine,
    )


def publish_load(load: LoadResult, output: str, name: str) -> LoadResult:
    """Overwrite the tables, ``manifests/<name>`` and ``quarantine/<name>`` together, then read them back."""
    spark = load.manifest.sparkSession
    tables = {f"{kind}.parquet": table for kind, table in load.tables.items()}
    tables |= {
        f"manifests/{name}": load.manifest,
        f"quarantine/{name}": load.quarantine,
    }
    with Publication(spark, output) as publication:

        def write_table(path: str) -> None:
            tables[path].write.options(**OVERWRITE_OPTIONS).parquet(
                publication.draft(path)
            )

        run_concurrently(spark, *(partial(write_table, path) for path in tables))
    *stored_tables, manifest, quarantine = (
        spark.read.schema(table.schema).parquet(f"{output}/{path}")
        for path, table in tables.items()
    )
    return LoadResult(dict(zip(load.tables, stored_tables)), manifest, quarantine)


# --- Sender extracts ---


def _with_file_id(feed: Feed) -> Feed:
    """Add a ``file_id`` lineage column to the feed so each stored row can be traced to its source file."""
    base_schema = StructType(
        [field for field in build_feed_schema(feed) if field.name != "file_id"]
    )
    columns = f"{base_schema.toDDL()}, file_id bigint"
    return replace(
        feed,
        columns=columns,
        from_delivery={**feed.from_delivery, "file_id": "file_id"},
    )


def _audit_load(stored: LoadResult, feeds: Sequence[Feed]) -> DataFrame:
    """Return each file's outcome, with row counts recomputed from the stored tables and quarantine."""

    def select_audit_measures(feed: Feed) -> DataFrame:
        table = stored.tables[feed.kind]
        integer_columns = [
            name
            for name, dtype in table.dtypes
            if dtype == "bigint" and name not in feed.filled
        ]
        control_total = row_total(
            table[name].cast("decimal(20,0)") for name in integer_columns
        )
        return table.select(
            "file_id", lit(1).alias("stored_rows"), control_total.alias("control_total")
        )

    quarantined = stored.quarantine.select("file_id", lit(1).alias("quarantined_rows"))
    counts = align_measures(
        [*map(select_audit_measures, feeds), quarantined], ["file_id"]
    )
    audit = stored.manifest.drop(*_COUNT_COLUMNS).join(counts, "file_id", "left")
    header = when(col("outcome") == "loaded", col("header")).alias("header")
    measures = (
        zeroifnull(name).try_cast("bigint").alias(name)
        for name in (*_COUNT_COLUMNS, "control_total")
    )
    return audit.select("file_id", "programme_id", "kind", "outcome", header, *measures)


def load_extracts(
    spark: SparkSession,
    inbox_path: str,
    output: str,
    extracts: Sequence[Feed] = EXTRACTS,
    folder: str = "extracts/",
) -> DataFrame:
    """Load inbox files whose path starts with ``folder`` and return a per-file audit of the stored data.

    ``inbox_path`` is the inbox table or a folder. Unusable files are excluded, bad records are quarantined and the rest
    is loaded. ``control_total`` sums the source integers in a file's stored records; it is null on 64-bit overflow.
    """
    inbox_path = inbox_path.rstrip("/").removesuffix(".parquet")
    feeds = [_with_file_id(feed) for feed in extracts]
    in_folder = col("file_path").startswith(folder)
    with temporary_stages(spark):
        if files.exists(spark, f"{inbox_path}.parquet"):
            deliveries = load_inbox_deliveries(
                read_inbox(spark, inbox_path).filter(in_folder), feeds
            )
        else:
            deliveries = load_folder_deliveries(
                list_files(spark, {"": inbox_path}).filter(in_folder), feeds
            )
        return _audit_load(
            publish_load(prepare_load(deliveries, feeds), output, "extracts"), feeds
        )


def run_extract_inbox_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracts: Sequence[Feed] = EXTRACTS,
    extracts_folder: str = "extracts/",
) -> DataFrame:
    """Load sender extracts into typed tables and return an audit covering every delivered file and record."""
    return load_extracts(
        spark,
        f"{data_dir}/source_files",
        resolve_output_folder(spark, output_dir),
        extracts,
        extracts_folder,
    )


# --- Full-table loads ---


def _build_table_feed(feed: Feed) -> Feed:
    """Scope a feed to the folder named after its table. By default, it matches every delimited file there."""
    platform_from_path = feed.kind == "social_weekly" and "platform" not in {
        *feed.headers,
        *feed.filled,
    }
    paths = feed.paths or (
        _SOCIAL_FILE_PATHS if platform_from_path else _ANY_FILE_PATHS
    )
    return replace(
        feed,
        paths=tuple(
            PathTemplate(f"{feed.kind}/{path.form}", path.parts, ignore_case=True)
            for path in paths
        ),
        from_path={
            **feed.from_path,
            **({"platform": "platform"} if platform_from_path else {}),
        },
        lenient=True,
    )


def _find_rejection_reason(load: LoadResult) -> str | None:
    """Return the first completeness check failure, if any. An export with no data files needs a ``_SUCCESS`` marker."""
    failed_files = load.manifest.filter(~col("problem").isin(*_IGNORABLE_REASONS))
    for path, reason in (
        failed_files.select("file_path", "reason").orderBy("file_path").take(1)
    ):
        return f"{path} cannot be loaded: {reason}."
    for path, status, text in load.quarantine.select(
        "file_path", "status", left("raw_record", lit(200))
    ).take(1):
        return f"{path} has a record with a {status.replace('_', ' ')}: {text!r}."
    folder_stats = load.manifest.groupBy(substring_index("file_path", "/", 1)).agg(
        count_if(col("outcome") == "loaded"),
        count_if((col("outcome") == "skipped") & ~col("file_path").rlike("/[._]")),
        count_if(col("file_path").endswith("/_SUCCESS")),
    )
    counts_by_folder = {name: counts for name, *counts in folder_stats.collect()}
    for name in load.tables:
        loaded, skipped, success_markers = counts_by_folder.get(name, (0, 0, 0))
        if not loaded and (skipped or not success_markers):
            return f"The folder of {name} holds no file that can be loaded; {skipped} were skipped."
        if skipped:
            _log.warning(
                "%d files in the folder of %s were skipped; the manifest says why.",
                skipped,
                name,
            )
    return None


def load_csv_tables(
    spark: SparkSession,
    csv_folders: Mapping[str, str],
    output: str,
    multi_line: bool = True,
    csv_feeds: Sequence[Feed] = (),
) -> dict[str, DataFrame]:
    """Load each input table from its CSV folder into the data folder ``output`` and return the stored tables.

    The tables must be complete, so a rejected file, a bad record or a folder with nothing to load fails the job
    before any table is replaced. The manifest and bad records are then written under ``refused``. Social exports have
    no platform column, so it is parsed from the path, as in ``2024/twitter_weekly.csv``, ``twitter/2024.csv`` or
    ``platform=twitter/2024.csv``. ``csv_feeds`` overrides the header mappings and fill values of individual tables.
    """
    feeds_by_kind = {feed.kind: feed for feed in csv_feeds}
    feeds = [
        _build_table_feed(feeds_by_kind.get(name, Feed(name))) for name in csv_folders
    ]
    with temporary_stages(spark):
        load = prepare_load(
            load_folder_deliveries(list_files(spark, csv_folders), feeds, multi_line),
            feeds,
        )
        if rejection_reason := _find_rejection_reason(load):
            publish_load(load._replace(tables={}), f"{output}/refused", "csv_intake")
            raise LoadRejectedError(
                f"{rejection_reason} No table was replaced; see {output}/refused."
            )
        return publish_load(load, output, "csv_intake").tables


def compute_control_totals(name: str, table: DataFrame) -> DataFrame:
    """Return each column's row count, non-null count and sum of lengths, magnitudes or seconds for reconciliation."""

    def to_control_value(column: Column, dtype: str) -> Column:
        if dtype == "string":
            return length(column).cast("double")
        if dtype not in ("date", "timestamp_ntz"):
            return F.abs(finite_or_null(column.cast("double")))
        ts = column.cast("timestamp_ntz")
        seconds = (
            hour(ts) * 3600
            + minute(ts) * 60
            + date_part(lit("SECOND"), ts).cast("double")
        )
        return unix_date(column.cast("date")) * 86400.0 + seconds

    column_stats = explode_rows(
        {
            "table_name": lit(name),
            "column_name": lit(column),
            "row_count": count("*"),
            "value_count": count(column),
            "control_total": total(to_control_value(col(column), dtype)),
        }
        for column, dtype in table.dtypes
    )
    return table.agg(column_stats)


def run_csv_intake(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = PROGRAMME_INPUTS,
    multi_line: bool = True,
    csv_feeds: Sequence[Feed] = (),
) -> DataFrame:
    """Load a CSV folder per table into a data folder that the other jobs can read, and return control totals."""
    folders = {name: f"{csv_dir}/{name}" for name in tables}
    stored_tables = load_csv_tables(
        spark, folders, resolve_output_folder(spark, output_dir), multi_line, csv_feeds
    )
    return reduce(
        DataFrame.unionByName,
        (compute_control_totals(name, table) for name, table in stored_tables.items()),
    )
