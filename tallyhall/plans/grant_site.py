"""Publish the grant site as one named CSV file per table, either for every workbook or as a live site per programme."""

import logging

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    get,
    instr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhall import files
from tallyhall.functions import once
from tallyhall.functions.text import quote_csv_field, empty_to_null, theme_slug
from tallyhall.operators.ranking import get_latest_rows, get_top_rows
from tallyhall.operators.reshape import explode_rows
from tallyhall.plans.grants import (
    STRAND_KEYS,
    SHEET_KEYS,
    THEME_TABLE_KEYS,
    applied_vs_funded,
    area_metrics,
    strand_columns,
    strand_summary,
    build_theme_csv_lines,
)
from tallyhall.plans.inbox import extract_cleaned_metrics, read_metrics, scan_and_clean
from tallyhall.settings import GRANTS, GrantSettings
from tallyhall.sinks.named_files import (
    PublishedFileTree,
    write_file_atomically,
    read_files,
    write_files,
)
from tallyhall.sinks.published import (
    DIGEST_PREFIX,
    MAX_NAME_BYTES,
    generate_version_name,
)
from tallyhall.sinks.stored import AppendTable
from tallyhall.sources.delimited import extract_raw_records
from tallyhall.sources.tables import SCHEMAS, read_inbox
from tallyhall.sources.workbooks import get_read_outcomes
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    resolve_output_folder,
    repartition_by_rows,
    temporary_stages,
)

WARD_FILE_HEADER = "ward_code,metric,ward_name,value"
DIVERSITY_FILE_HEADER = "THEME,METRIC,APPLIED,FUNDED"
_DELIVERY_SCHEMA = (
    "programme_id bigint, file_id bigint, file_path string, modified_at timestamp_ntz"
)
_RECENCY_COLUMNS = ("modified_at", "file_id")
_log = logging.getLogger(__name__)


# --- File contents ---


def site_files(
    metrics: DataFrame, wards: DataFrame, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Build the ``file_id``, ``path`` and ``content`` of a file for each wide-format theme table and each ward table.

    If themes share a path, the one that starts last in its sheet is kept. A slug that is not a valid file name is
    replaced by its digest. Paths can only collide within a sheet, so a single shuffle by sheet deduplicates them and
    also co-locates each directory's files for the writer.
    """
    public_metrics = metrics.filter(~col("theme").isin(grants.staged_diversity_themes))
    row_count = metrics.count()
    theme_tables = build_theme_csv_lines(
        public_metrics, grants, row_count, least=["row_no"]
    ).select(
        *THEME_TABLE_KEYS, "row_no", array("header_line", "data_line").alias("lines")
    )
    tables = theme_tables.unionByName(
        _build_ward_csv_lines(public_metrics, wards, grants, row_count)
    )
    header = when(col("theme").isin(list(grants.ward_themes)), WARD_FILE_HEADER)
    # Sheets with a null key cannot be distinguished, so their files contain no data.
    lines = when(isnotnull("workbook_id") & isnotnull("scheme"), col("lines"))
    contents = tables.select(
        *THEME_TABLE_KEYS,
        "row_no",
        concat_ws("\n", header, lines, lit("")).alias("content"),
    )
    slug = theme_slug("theme")
    is_valid_name = (
        octet_length(slug) + len(".csv") <= MAX_NAME_BYTES
    ) & ~slug.contains("\0")
    file_stem = when(is_valid_name, slug).otherwise(
        concat(lit(DIGEST_PREFIX), sha2(slug, 256))
    )
    named_files = repartition_by_rows(contents, row_count, *SHEET_KEYS).withColumn(
        "name", file_stem
    )
    return get_top_rows(named_files, [*SHEET_KEYS, "name"], [desc("row_no")], 1).select(
        col("workbook_id").alias("file_id"),
        format_string("%s/%s/%s.csv", *SHEET_KEYS, "name").alias("path"),
        "content",
    )


def _build_ward_csv_lines(
    metrics: DataFrame, wards: DataFrame, grants: GrantSettings, row_count: int
) -> DataFrame:
    """Return each ward table's first ``row_no`` and its CSV ``lines`` in ward order, even if no row matches a ward."""
    line = concat_ws(
        ",",
        quote_csv_field("ward_code"),
        quote_csv_field("theme"),
        quote_csv_field("ward_name"),
        "value",
    ).alias("line")
    sortable_line = when(
        isnotnull("ward_code"), struct("line_no", "ward_code", "row_no", line)
    )
    return (
        area_metrics(metrics, wards, grants, row_count=row_count, with_unpicked=True)
        .join(wards, col("ward_code") == col("wd21cd"), "left")
        .groupBy(*THEME_TABLE_KEYS)
        .agg(
            F.min("row_no").alias("row_no"),
            sort_array(collect_list(sortable_line)).line.alias("lines"),
        )
    )


def _collect_sorted_csv_lines(*value_columns: str) -> Column:
    """Collect a group's rows as CSV lines of their labels and ``value_columns``, sorted by theme and then metric."""
    line = concat_ws(
        ",", quote_csv_field("theme"), quote_csv_field("metric"), *value_columns
    ).alias("line")
    return sort_array(
        collect_list(when(isnotnull("theme"), struct("theme", "metric", line)))
    ).line


def build_strand_files(
    metrics: DataFrame, workbooks: DataFrame, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Build each strand's summary and a file per non-empty diversity theme, with the same schema as ``site_files``.

    Every ``workbook_id`` in ``workbooks`` gets summary files, even if they contain only a header.
    """

    def build_file(path: Column, header: str, *value_columns: str) -> dict[str, Column]:
        content = concat_ws(
            "\n", lit(header), _collect_sorted_csv_lines(*value_columns), lit("")
        )
        return {
            "path": format_string("%s/%s.csv", "workbook_id", path),
            "content": content,
        }

    def build_summary_file(strand: str) -> dict[str, Column]:
        total_columns = strand_columns(strand, grants)
        return build_file(
            lit(f"{strand}_summary"),
            ",".join(["theme", "metric", *total_columns]).upper(),
            *total_columns,
        )

    diversity_columns = build_file(
        format_string("diversity/%s/%s", "strand", "theme"),
        DIVERSITY_FILE_HEADER,
        "applied",
        "funded",
    )
    summaries = strand_summary(metrics, grants).unionByName(
        workbooks.select("workbook_id"), allowMissingColumns=True
    )
    diversity_files = (
        applied_vs_funded(metrics, grants)
        .groupBy(*STRAND_KEYS, "theme")
        .agg(explode_rows([diversity_columns]))
    )
    summary_files = summaries.groupBy("workbook_id").agg(
        explode_rows(map(build_summary_file, grants.strands))
    )
    return summary_files.union(
        diversity_files.select(*summary_files.columns)
    ).withColumnRenamed("workbook_id", "file_id")


def _materialize_files(contents: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the files and return them with a combined digest. Warn if any theme is not a valid file name."""
    contents, stats = materialise_with_aggregates(
        contents,
        digest=zeroifnull(bit_xor(xxhash64("path", "content"))),
        renamed=count_if(col("path").contains(f"/{DIGEST_PREFIX}")),
    )
    if stats["renamed"]:
        _log.warning(
            "%d themes cannot name a file, so theirs start with %s",
            stats["renamed"],
            DIGEST_PREFIX,
        )
    return contents, stats["digest"] % 2**64


# --- Publishing files for every workbook ---


def publish_site_files(
    spark: SparkSession,
    workbooks_path: str,
    wards_path: str,
    output: str,
    grants: GrantSettings = GRANTS,
    with_strand_files: bool = False,
) -> DataFrame:
    """Write every table of every workbook to its own file, then read the files back and return them.

    Each release is a directory under ``site_files`` named after a digest of its content, and the sibling ``CURRENT``
    file points to the last complete release. Rerunning an interrupted job completes the same release, and changed
    workbooks create a new one, so a release never contains stale files. ``output`` must be a shared mount, HDFS, S3 or
    GCS. ``with_strand_files`` adds the diversity tables and the summaries.
    """
    metrics = read_metrics(spark, workbooks_path, output, grants)
    table_files = site_files(
        metrics, spark.read.schema(SCHEMAS["wards"]).parquet(wards_path), grants
    )
    contents, digest = _materialize_files(
        table_files.union(build_strand_files(metrics, metrics, grants))
        if with_strand_files
        else table_files
    )
    site_dir = f"{output}/site_files"
    release_name = f"release-{digest:016x}"
    staging_name = f"_drafts-{generate_version_name()}"
    staging_dir = files.ManagedDirectory(spark, f"{site_dir}/{staging_name}")
    try:
        written_files = write_files(contents, f"{site_dir}/{release_name}", staging_dir)
        filesystem, root = FileSystem.from_uri(files.to_uri(spark, site_dir))
        write_file_atomically(
            filesystem,
            f"{root}/CURRENT",
            release_name,
            f"{root}/{staging_name}/CURRENT",
        )
    finally:
        staging_dir.remove()
    return read_files(written_files, f"{site_dir}/{release_name}")


def run_grant_site_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
    with_strand_files: bool = False,
) -> DataFrame:
    """Publish the workbooks in the inbox as the site's directory tree of wide-format theme files and ward files."""
    input_paths = f"{data_dir}/source_files", f"{data_dir}/wards.parquet"
    return publish_site_files(
        spark,
        *input_paths,
        resolve_output_folder(spark, output_dir),
        grants,
        with_strand_files,
    )


# --- Live site per programme ---


def validate_workbooks(inbox: DataFrame, scan: DataFrame) -> DataFrame:
    """Return each workbook in a scan of ``inbox`` with its rejection ``reason``, which is null for valid workbooks."""
    error = when(
        col("outcome") != "read", concat_ws(": ", "outcome", "sheet", "detail")
    )
    errors_by_file = (
        get_read_outcomes(scan)
        .groupBy("file_id")
        .agg(sort_array(collect_set(error)).alias("faults"))
    )
    reason = concat_ws("; ", when(isnull("programme_id"), "no_programme"), "faults")
    deliveries = inbox.select(
        "programme_id", "file_id", "file_path", "modified_at"
    ).distinct()
    return (
        deliveries.join(errors_by_file, "file_id")
        .withColumn("reason", empty_to_null(reason))
        .drop("faults")
    )


class GrantSite:
    """Publishes each programme's files under ``site/<programme_id>`` from its most recently modified valid workbook.

    A workbook is valid if it is readable and has every scheme's sheet with its label columns. Invalid workbooks are
    recorded once each under ``quarantine/site_workbooks`` and never affect the site. The published result does not
    depend on batch order, batch size or replays.
    """

    def __init__(
        self, spark: SparkSession, output: str, grants: GrantSettings = GRANTS
    ):
        self.spark, self.grants = spark, grants
        self.tree = PublishedFileTree(
            spark, output, "site", _DELIVERY_SCHEMA, "programme_id"
        )
        self.refused = AppendTable(
            spark,
            f"{output}/quarantine/site_workbooks",
            f"{_DELIVERY_SCHEMA}, reason string",
        )

    def apply(self, inbox: DataFrame, wards: DataFrame) -> None:
        """Process a batch of files, and publish a release for each programme that has a newer valid workbook."""
        self.tree.complete()
        with temporary_stages(self.spark):
            scan = materialise(scan_and_clean(inbox, self.grants))
            workbooks, stats = materialise_with_aggregates(
                validate_workbooks(inbox, scan), faulty=count("reason")
            )
            if stats["faulty"]:
                self._report(workbooks.filter(isnotnull("reason")))
            selected_workbooks, stats = materialise_with_aggregates(
                self._newer(workbooks.filter(isnull("reason"))), rows=count("*")
            )
            if stats["rows"]:
                self.tree.release(
                    selected_workbooks,
                    self._contents(
                        extract_cleaned_metrics(scan), selected_workbooks, wards
                    ),
                )

    def figures(self) -> DataFrame:
        """Read back each live file and return its ``header_line``, data row count and the sum of its last column."""
        self.tree.complete()
        live_files = self.tree.read().withColumn("file_bytes", col("content"))
        data_rows = F.slice("records", 2, size("records"))
        last_column_values = transform(
            data_rows, lambda row: substring_index(row, ",", -1).cast("double")
        )
        return live_files.withColumn(
            "records", once(extract_raw_records(lit(",")))
        ).select(
            "path",
            "programme_id",
            "file_id",
            get("records", 0).alias("header_line"),
            size(data_rows).cast("bigint").alias("row_count"),
            aggregate(
                last_column_values, lit(0.0), lambda acc, value: acc + value
            ).alias("check_sum"),
        )

    def _report(self, invalid_workbooks: DataFrame) -> None:
        quarantined = self.refused.read()
        new_rejections, stats = materialise_with_aggregates(
            invalid_workbooks.select(*quarantined.columns).subtract(quarantined),
            rows=count("*"),
        )
        if stats["rows"]:
            self.refused.append(new_rejections, self.refused.next_number())
            _log.warning(
                "%d workbooks cannot go live; see %s", stats["rows"], self.refused.path
            )

    def _newer(self, valid_workbooks: DataFrame) -> DataFrame:
        """Return each programme's latest valid workbook in the batch, if it is newer than the live one."""
        live_versions = self.tree.releases.read(matching=valid_workbooks).select(
            "programme_id", struct(*_RECENCY_COLUMNS).alias("live")
        )
        latest = get_latest_rows(
            valid_workbooks, ["programme_id"], _RECENCY_COLUMNS
        ).join(live_versions, "programme_id", "left")
        return latest.filter(
            isnull("live") | (struct(*_RECENCY_COLUMNS) > col("live"))
        ).drop("live", "reason")

    def _contents(
        self, metrics: DataFrame, selected_workbooks: DataFrame, wards: DataFrame
    ) -> DataFrame:
        """Build the files of the selected workbooks, with paths prefixed by programme ID instead of workbook ID."""
        workbook_ids = selected_workbooks.select(col("file_id").alias("workbook_id"))
        # Deduplicate so that a file appearing twice in the batch is not double-counted.
        metrics = materialise(
            metrics.join(workbook_ids, "workbook_id", "left_semi").distinct()
        )
        table_files = site_files(metrics, wards, self.grants).union(
            build_strand_files(metrics, workbook_ids, self.grants)
        )
        path = concat(
            col("programme_id").cast("string"), substr("path", instr("path", "/"))
        )
        return _materialize_files(
            table_files.join(selected_workbooks, "file_id").select(
                path.alias("path"), "content"
            )
        )[0]


def release_grant_site(
    spark: SparkSession,
    workbooks_path: str,
    wards_path: str,
    output: str,
    grants: GrantSettings = GRANTS,
    batches: int = 1,
) -> DataFrame:
    """Apply a directory of XLSX files or the inbox table to the site in batches, and return per-file statistics."""
    inbox = read_inbox(spark, workbooks_path)
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(wards_path)
    site = GrantSite(spark, output, grants)
    for batch_index in range(batches):
        site.apply(
            inbox.filter(pmod(xxhash64("file_id"), lit(batches)) == batch_index), wards
        )
    return site.figures()


def run_grant_site_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish each programme's grant site from its latest valid workbook, and return statistics for the live files."""
    input_paths = f"{data_dir}/source_files", f"{data_dir}/wards.parquet"
    return release_grant_site(
        spark, *input_paths, resolve_output_folder(spark, output_dir), grants, batches
    )
