"""Grant reports: cleaned sheets, theme and ward tables, strand summaries and diversity counts.

Each input row has a ``workbook_id``, ``sheet``, ``row_no``, ``theme`` and ``metric``, plus period values as strings,
either in ``period_...`` columns or in a single ``periods`` array. Cleaning does not require a shuffle.

A theme table contains one sheet's metrics for one theme. Tables are stored in long format, one row per metric, because
each has its own manually entered header. Spreadsheets are limited to about a million rows, so a table always fits in a
single window partition.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    isnotnull,
    lit,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhall.functions import once
from tallyhall.functions.numbers import (
    cell_number,
    round_to_int,
    row_total,
    total,
    truncated_sum,
)
from tallyhall.functions.text import (
    base_theme,
    normalise_theme,
    quote_csv_field,
    has_stage,
    match_key,
    recode,
    strip_right,
    theme_slug,
    extract_theme_stage,
    strip_stage,
)
from tallyhall.operators.name_matching import build_official_ward_names
from tallyhall.operators.ranking import get_latest_rows
from tallyhall.operators.reshape import (
    profile_column_usage,
    columns_with_prefix,
    pivot_aggregates,
)
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.settings import GRANTS, STAGES, GrantSettings
from tallyhall.sinks.published import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    Publication,
    safe_partition_value,
    publish_csv,
    publish_parquet,
    resolve_readable_path,
    warn_hashed_partitions,
    table_folder,
)
from tallyhall.sources.tables import SCHEMAS
from tallyhall.workspace import (
    run_concurrently,
    materialise,
    resolve_output_folder,
    repartition_by_rows,
)

PERIOD_PREFIX = "period_"
SHEET_KEYS = ("workbook_id", "scheme")
VERSION_KEYS = ["return_id", "workbook_id"]
RECENCY_COLUMNS = ("saved_at", "workbook_id")

THEME_TABLE_KEYS = (*SHEET_KEYS, "theme")
THEME_TABLES_SCHEMA = """
    workbook_id bigint, scheme string, theme string, metric string,
    theme_slug string, label string, value bigint, row_total bigint"""
# Maps each output column name to its art form label in the source sheets.
ART_FORMS = {
    "ceramics": "Ceramics",
    "misc_forms": "Misc. forms",
    "print_zines": "Print/Zines",
    "puppetry": "Puppetry",
    "song": "Song",
    "story_verse": "Story, verse",
}

LABEL_KEYS = ("workbook_id", "theme", "metric")

STRAND_KEYS = ("workbook_id", "strand")


# --- Cleaning ---


def period_columns(df: DataFrame) -> list[str]:
    return columns_with_prefix(df, PERIOD_PREFIX)


def filter_scheme_rows(df: DataFrame, grants: GrantSettings = GRANTS) -> DataFrame:
    """Keep only rows from the configured scheme sheets."""
    return df.filter(col("sheet").isin(grants.sheets))


def clean_labels(grants: GrantSettings = GRANTS) -> dict[str, Column]:
    """Return expressions that derive ``scheme`` and ``strand`` and normalise ``theme`` and ``metric``."""
    return {
        "scheme": recode(
            "sheet", {scheme.sheet: scheme.key for scheme in grants.schemes}
        ),
        "strand": recode(
            "sheet", {scheme.sheet: scheme.strand for scheme in grants.schemes}
        ),
        "theme": normalise_theme("theme"),
        "metric": strip_right("metric"),
    }


def get_labelled_rows(df: DataFrame, grants: GrantSettings = GRANTS) -> DataFrame:
    """Return scheme rows with a non-null theme and metric, normalising labels but leaving period values unparsed."""
    labelled_df = filter_scheme_rows(df, grants).filter(
        isnotnull("theme") & isnotnull("metric")
    )
    return labelled_df.withColumns(clean_labels(grants))


def period_total(df: DataFrame) -> Column:
    """Return an expression that sums each row's numeric period values."""
    if "periods" in df.columns:
        return aggregate(
            "periods", lit(0.0), lambda acc, cell: row_total([acc, cell_number(cell)])
        )
    return row_total(map(cell_number, period_columns(df))).cast("double")


def clean_metric_sheets(
    df: DataFrame, grants: GrantSettings = GRANTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each labelled scheme row with the ``total`` of its numeric period values."""
    return get_labelled_rows(df, grants).select(
        *keep,
        *SHEET_KEYS,
        "row_no",
        "strand",
        "theme",
        "metric",
        period_total(df).alias("total"),
    )


def sheet_usage(df: DataFrame) -> DataFrame:
    """Report the non-empty columns and blank row count of each sheet, including non-scheme sheets."""
    usage = profile_column_usage(
        df,
        ["theme", "metric", *period_columns(df), "notes"],
        by=["workbook_id", "sheet"],
    )
    return usage.select(
        "workbook_id",
        "sheet",
        array_join("filled", ",").alias("kept_columns"),
        size(F.filter("filled", lambda name: name.startswith(PERIOD_PREFIX)))
        .cast("bigint")
        .alias("period_columns"),
        "blank_rows",
        "kept_rows",
    )


def get_workbook_versions(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by return and workbook, computing the latest ``saved_at`` and any additional ``aggregates``."""
    return df.groupBy(*VERSION_KEYS).agg(
        F.max("saved_at").alias("saved_at"), *aggregates
    )


def get_latest_workbooks(df: DataFrame) -> DataFrame:
    """Select the most recently saved workbook per return, breaking ties by the highest ``workbook_id``."""
    return get_latest_rows(get_workbook_versions(df), ["return_id"], RECENCY_COLUMNS)


def filter_latest_workbook_rows(df: DataFrame) -> DataFrame:
    return df.join(get_latest_workbooks(df), VERSION_KEYS, "left_semi")


def run_clean_metric_sheets(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Normalise the grant sheet labels and sum each row's period values."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return clean_metric_sheets(raw_df, grants)


def run_sheet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet's column usage and blank rows."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return sheet_usage(raw_df)


def run_metrics_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Write the cleaned rows partitioned by scheme and theme, then read them back and summarise each partition."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    partition_value = safe_partition_value("theme", col("theme"))
    # Preserve themes that are not valid partition values in a separate column so they can be restored on read.
    original_theme = when(partition_value != col("theme"), col("theme"))
    metrics = clean_metric_sheets(raw_df, grants).hint("rebalance", "scheme", "theme")
    output_df = metrics.withColumns(
        {"theme": partition_value, "theme_text": original_theme}
    )
    path = table_folder(spark, output_dir, "metrics")
    published_df = publish_parquet(output_df, path, ["scheme", "theme"])
    warn_hashed_partitions(spark, path)
    return published_df.groupBy(
        "scheme", coalesce("theme_text", "theme").alias("theme")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("workbook_id").alias("workbook_count"),
        F.sum("total").alias("total_sum"),
    )


# --- Theme tables ---


def filter_standard_themes(
    metrics: DataFrame, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Exclude ward themes and confidential diversity themes from the cleaned rows."""
    return metrics.filter(~col("theme").isin(grants.special_themes))


def metric_value() -> Column:
    """Return the aggregate for a metric's published value: the mean ``total``, rounded half to even."""
    return round_to_int(avg("total"))


def aggregate_metric_values(metrics: DataFrame, least: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one ``value`` per theme table and metric, with the minimum of each column in ``least``."""
    return metrics.groupBy(*THEME_TABLE_KEYS, "metric").agg(
        metric_value().alias("value"), *_min_aggregates(least)
    )


def _min_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.min(name).alias(name) for name in columns]


def _contribution_to_total(grants: GrantSettings) -> Column:
    """Return the metric's ``value``, or 0 if it is excluded from the table total."""
    return when(col("metric").isin(list(grants.exclude_from_total)), 0).otherwise(
        col("value")
    )


def theme_tables(
    metrics: DataFrame,
    grants: GrantSettings = GRANTS,
    row_count: int | None = None,
    least: Sequence[str] = (),
) -> DataFrame:
    """Return each metric's value, its table's ``row_total`` and the per-metric minimum of each column in ``least``.

    Labels rarely repeat, so partial aggregation would not reduce the shuffle. A single repartition by table serves both
    the aggregation and the window. It is sized from the total row count, which requires no label normalisation or cell
    parsing. Pass ``row_count`` if it is already known.
    """
    row_count = metrics.count() if row_count is None else row_count
    return aggregate_metric_values(
        repartition_by_rows(
            filter_standard_themes(metrics, grants), row_count, *THEME_TABLE_KEYS
        ),
        least,
    ).select(
        *THEME_TABLE_KEYS,
        "metric",
        theme_slug("theme").alias("theme_slug"),
        replace("metric", lit(","), lit(" ")).alias("label"),
        "value",
        F.sum(_contribution_to_total(grants))
        .over(Window.partitionBy(*THEME_TABLE_KEYS))
        .alias("row_total"),
        *least,
    )


def pivot_theme(
    metrics: DataFrame, theme: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot a theme's metrics into ``columns``, one row per sheet. ``row_total`` also includes unlisted metrics."""
    values = aggregate_metric_values(metrics.filter(col("theme") == theme))
    return values.groupBy(*SHEET_KEYS).agg(
        *pivot_aggregates("metric", "value", columns, F.max),
        total("value").alias("row_total"),
    )


def build_theme_csv_lines(
    metrics: DataFrame,
    grants: GrantSettings = GRANTS,
    row_count: int | None = None,
    least: Sequence[str] = (),
) -> DataFrame:
    """Render each theme table as a wide-format CSV header line and data line, with metrics sorted lexicographically.

    The result includes the per-table minimum of each column in ``least``. The total is computed in the aggregation that
    collects the cells, which avoids the sort and window required by the long format.
    """
    cell = struct(
        "metric",
        quote_csv_field("label").alias("label"),
        concat_ws("", "value").alias("figure"),
    )
    table_total = F.sum(_contribution_to_total(grants)).alias("row_total")
    return (
        theme_tables(metrics, grants, row_count, least)
        .groupBy(*THEME_TABLE_KEYS)
        .agg(
            sort_array(collect_list(cell)).alias("cells"),
            table_total,
            *_min_aggregates(least),
        )
        .select(
            *THEME_TABLE_KEYS,
            concat("scheme", lit("/"), theme_slug("theme"), lit(".csv")).alias(
                "file_name"
            ),
            concat_ws(",", lit("THEME"), "cells.label", lit("total")).alias(
                "header_line"
            ),
            concat_ws(",", quote_csv_field("theme"), "cells.figure", "row_total").alias(
                "data_line"
            ),
            *least,
        )
    )


def theme_catalogue(metrics: DataFrame) -> DataFrame:
    """List each scheme's themes and their slugs, flagging slug collisions within a scheme."""
    themes = metrics.groupBy("scheme", "theme").agg(
        extract_theme_stage("theme").alias("stage"),
        base_theme("theme").alias("base_theme"),
        theme_slug("theme").alias("theme_slug"),
        count_distinct("workbook_id").alias("workbook_count"),
        count_distinct("metric").alias("metric_count"),
    )
    return themes.withColumn(
        "slug_clash", count("*").over(Window.partitionBy("scheme", "theme_slug")) > 1
    )


def publish_by_theme(df: DataFrame, path: str, group_col: str = "scheme") -> DataFrame:
    """Publish CSV partitioned by ``group_col`` and theme slug, then read it back.

    Themes with the same slug share a partition but remain distinguishable. Rebalancing limits the number of files per
    partition while still splitting partitions that are too large for one task.
    """
    partition_cols = [group_col, "theme_slug"]
    rebalanced_df = df.withColumn("theme_slug", theme_slug("theme")).hint(
        "rebalance", *partition_cols
    )
    output_df = rebalanced_df.withColumn(
        "theme_slug", safe_partition_value("theme_slug", col("theme_slug"))
    )
    published_df = publish_csv(output_df, path, partition_cols)
    warn_hashed_partitions(df.sparkSession, path)
    return published_df.withColumn("theme_slug", theme_slug("theme")).select(
        *df.columns
    )


def read_theme_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read published theme tables, taking ``scheme`` from the partition path. Partially written output is rejected."""
    return (
        spark.read.schema(THEME_TABLES_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(resolve_readable_path(spark, path))
    )


def run_theme_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish the standard theme tables of every sheet."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    tables = theme_tables(clean_metric_sheets(raw_df, grants), grants)
    return publish_by_theme(tables, table_folder(spark, output_dir, "theme_tables"))


def run_funded_art_forms(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Pivot each sheet's funded art forms into columns."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    metrics = clean_metric_sheets(raw_df, grants)
    return pivot_theme(
        metrics, "ART FORM - FUNDED", ART_FORMS | {"stated_total": "Total"}
    )


def run_theme_csv_export(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Render every theme table as a wide-format CSV header line and data line."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return build_theme_csv_lines(clean_metric_sheets(raw_df, grants), grants)


def run_theme_catalogue(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """List the themes in use and flag slug collisions."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return theme_catalogue(clean_metric_sheets(raw_df, grants))


# --- Metrics by official ward ---


def _match_ward_rows(
    metrics: DataFrame,
    wards: DataFrame,
    grants: GrantSettings,
    row_count: int | None = None,
) -> DataFrame:
    """Left join ward rows to their candidate wards, setting ``ward_code`` on each ward's best match.

    Within a theme table, each ward matches its highest-scoring row, with ties broken by the lowest ``row_no``. Other
    rows with that label also match unless ``grants.one_row_per_ward`` is set. Each distinct label is scored only once
    across all sheets.
    """
    ward_rows = metrics.filter(col("theme").isin(*grants.ward_themes))
    labels = (
        ward_rows.select("metric").distinct().withColumn("key", match_key("metric"))
    )
    fuzzy_matches = build_official_ward_names(wards, grants.ward_scorer).close_to(
        labels, grants.min_ward_score
    )
    # Materialise the candidates so the broadcast decision is based on their actual size.
    candidates = materialise(fuzzy_matches.select("metric", "code", "score"))
    selection_key = col("row_no" if grants.one_row_per_ward else "metric")
    best_key = first(selection_key).over(
        Window.partitionBy(*THEME_TABLE_KEYS, "code").orderBy(desc("score"), "row_no")
    )
    joined_df = broadcast_or_salted_join(
        ward_rows, candidates, ["metric"], struct(*SHEET_KEYS, "row_no"), "left"
    )
    if row_count is not None:
        joined_df = repartition_by_rows(joined_df, row_count, *SHEET_KEYS)
    return joined_df.withColumn(
        "ward_code", when(selection_key == best_key, col("code"))
    )


def area_metrics(
    metrics: DataFrame,
    wards: DataFrame,
    grants: GrantSettings = GRANTS,
    keep: Sequence[str] = (),
    row_count: int | None = None,
    with_unpicked: bool = False,
) -> DataFrame:
    """Return ward theme metrics keyed by official ward code. By default, duplicate labels produce separate rows.

    Passing the ``row_count`` of ``metrics`` repartitions by sheet, so grouping by table needs no further shuffle.
    ``with_unpicked`` also keeps rows that have no candidate or are no ward's best match, with a null code and value.
    """
    matches = _match_ward_rows(metrics, wards, grants, row_count)
    is_matched = isnotnull("code") & isnotnull("ward_code")
    return (
        (matches if with_unpicked else matches.filter(is_matched))
        .withColumns(
            {
                "ward_name": col("metric"),
                "value": round_to_int(when(is_matched, col("total"))),
            }
        )
        .select(
            *keep, *SHEET_KEYS, "row_no", "ward_code", "theme", "ward_name", "value"
        )
    )


def ward_match_review(
    metrics: DataFrame, wards: DataFrame, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Return the ward rows that ``area_metrics`` drops or assigns to multiple wards."""
    ward_count = count("ward_code")
    return (
        _match_ward_rows(metrics, wards, grants)
        .groupBy(*SHEET_KEYS, "row_no", "theme", "metric", "total")
        .agg(
            ward_count.alias("ward_count"),
            when(ward_count == 0, "lost").otherwise("shared").alias("problem"),
            when(
                ward_count > 0, array_join(sort_array(collect_list("ward_code")), ",")
            ).alias("ward_codes"),
        )
        .filter(col("ward_count") != 1)
    )


def run_area_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish the ward themes of every sheet, keyed by official ward code."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    metrics = clean_metric_sheets(raw_df, grants)
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    report = area_metrics(metrics, wards, grants)
    return publish_by_theme(report, table_folder(spark, output_dir, "area_metrics"))


def run_ward_match_review(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """List the ward rows that are unmatched or match multiple wards."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    metrics = clean_metric_sheets(raw_df, grants)
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    return ward_match_review(metrics, wards, grants)


# --- Strand summaries ---


def _scheme_columns(schemes: Sequence[str]) -> dict[str, str]:
    return {f"total_{scheme}": scheme for scheme in schemes}


def _get_spine_rows(metrics: DataFrame, grants: GrantSettings) -> DataFrame:
    """Return the join spine: the first scheme's rows, which define each workbook's fixed list of labels."""
    return metrics.filter(col("scheme") == grants.schemes[0].key).select(
        "workbook_id", "row_no", "theme", "metric"
    )


def strand_summary(
    metrics: DataFrame, grants: GrantSettings = GRANTS, row_count: int | None = None
) -> DataFrame:
    """Compute scheme and strand totals per workbook and label in a single aggregation, without joins.

    Rows are repartitioned first because partial aggregation during the scan would hold every label of an input split in
    memory. Pass ``row_count`` if it is already known.
    """
    row_count = metrics.count() if row_count is None else row_count
    aggregates = []
    for strand, schemes in grants.strands.items():
        scheme_totals = pivot_aggregates(
            "scheme", "total", _scheme_columns(schemes), total
        )
        aggregates += [
            *scheme_totals,
            row_total(scheme_totals).alias(f"total_{strand}"),
        ]
    is_listed = (
        bool_or(col("scheme") == grants.summary_labels_from)
        if grants.summary_labels_from
        else lit(True)
    )
    repartitioned_df = repartition_by_rows(metrics, row_count, "workbook_id", "theme")
    return (
        repartitioned_df.groupBy(*LABEL_KEYS)
        .agg(*aggregates, is_listed.alias("listed"))
        .filter(col("listed"))
        .drop("listed")
    )


def build_spine_summary(
    metrics: DataFrame, strand: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Left join the first scheme's rows to a strand's totals. A scheme's total is null if it lacks the label."""
    columns = _scheme_columns(grants.strands[strand])
    totals = (
        metrics.filter(col("strand") == strand)
        .groupBy(*LABEL_KEYS)
        .agg(*pivot_aggregates("scheme", "total", columns, F.sum))
    )
    spine = _get_spine_rows(metrics, grants)
    summary = spine.join(totals, list(LABEL_KEYS), "left")
    return summary.select(
        *spine.columns, *columns, row_total(columns).alias(f"total_{strand}")
    )


def build_summary_by_metric(
    metrics: DataFrame, strand: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Left join the first scheme's rows to each scheme in a strand on workbook and metric, ignoring theme.

    This reproduces legacy summaries, where a label that occurs k times in each sheet fans out to k^4 rows.
    Prefer ``strand_summary``. All joins share the same partitioning and only match rows within a workbook.
    """
    columns = _scheme_columns(grants.strands[strand])
    summary = spine = _get_spine_rows(metrics, grants)
    for column, scheme in columns.items():
        scheme_df = metrics.filter(col("scheme") == scheme).select(
            "workbook_id", "metric", col("total").alias(column)
        )
        summary = summary.join(scheme_df, ["workbook_id", "metric"], "left").fillna(
            0.0, [column]
        )
    return summary.select(
        *spine.columns, *columns, row_total(columns).alias(f"total_{strand}")
    )


def strand_columns(strand: str, grants: GrantSettings = GRANTS) -> list[str]:
    """Return a strand's column names in ``strand_summary``: its scheme totals, then the strand total."""
    return list(_scheme_columns([*grants.strands[strand], strand]))


def publish_strand_summaries(
    summary: DataFrame, output: str, grants: GrantSettings = GRANTS
) -> dict[str, DataFrame]:
    """Publish each strand's columns as a separate table in one all-or-nothing operation, then read them back."""
    spark = summary.sparkSession
    tables = {
        strand: summary.select(*LABEL_KEYS, *strand_columns(strand, grants))
        for strand in grants.strands
    }
    with Publication(spark, output) as publication:

        def write_summary(strand: str) -> None:
            tables[strand].write.options(**CSV_WRITE_OPTIONS).csv(
                publication.draft(f"{strand}_summary")
            )

        run_concurrently(spark, *(partial(write_summary, strand) for strand in tables))
    return {
        strand: spark.read.schema(table.schema)
        .options(**CSV_READ_OPTIONS)
        .csv(f"{output}/{strand}_summary")
        for strand, table in tables.items()
    }


def run_strand_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish the summary of each strand, and return them as one wide table."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    summary = materialise(strand_summary(clean_metric_sheets(raw_df, grants), grants))
    publish_strand_summaries(summary, resolve_output_folder(spark, output_dir), grants)
    return summary


def run_spine_join(
    spark: SparkSession,
    data_dir: str,
    strand: str = "revenue",
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Left join the labels of each workbook's first scheme to a strand's totals."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return build_spine_summary(clean_metric_sheets(raw_df, grants), strand, grants)


def run_label_join(
    spark: SparkSession,
    data_dir: str,
    strand: str = "project",
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Join a strand's schemes on workbook and metric, ignoring theme, to reproduce legacy summaries."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return build_summary_by_metric(clean_metric_sheets(raw_df, grants), strand, grants)


# --- Applied vs funded counts ---


def aggregate_stage_counts(
    metrics: DataFrame, group_cols: tuple[str, ...], grants: GrantSettings = GRANTS
) -> DataFrame:
    """Sum ``applied`` and ``funded`` counts by ``group_cols``, diversity theme and metric. A missing stage is 0."""
    base_themes = {
        f"{theme} - {stage}": theme
        for theme in grants.diversity_themes
        for stage in STAGES
    }
    return (
        metrics.filter(col("theme").isin(list(base_themes)))
        .withColumns(
            {
                "stage": extract_theme_stage("theme"),
                "theme": recode("theme", base_themes),
            }
        )
        .groupBy(*group_cols, "theme", "metric")
        .agg(
            *pivot_aggregates(
                "stage",
                "total",
                {stage.lower(): stage for stage in STAGES},
                truncated_sum,
            )
        )
    )


def applied_vs_funded(metrics: DataFrame, grants: GrantSettings = GRANTS) -> DataFrame:
    """Aggregate diversity counts by workbook and strand so applicants cannot be traced to an individual scheme."""
    has_applied = col("applied") != 0
    has_funded = col("funded") != 0
    row_filter = {
        "both": has_applied & has_funded,
        "either": has_applied | has_funded,
        "none": lit(True),
    }[grants.nonzero_counts]
    if grants.diversity_labels is not None:
        is_listed = lit(False)
        for theme, labels in grants.diversity_labels.items():
            is_listed |= (col("theme") == theme) & col("metric").isin(list(labels))
        row_filter &= is_listed
    return aggregate_stage_counts(metrics, STRAND_KEYS, grants).filter(row_filter)


def join_applied_to_funded(metrics: DataFrame) -> DataFrame:
    """Inner join applied and funded rows on sheet, base theme and metric. Duplicate labels match many-to-many."""
    applied_df, funded_df = (
        metrics.filter(has_stage("theme", stage)).select(
            *SHEET_KEYS,
            once(strip_stage("theme", stage)).alias("theme"),
            "metric",
            col("row_no").alias(f"{stage.lower()}_row"),
            round_to_int("total").alias(stage.lower()),
        )
        for stage in STAGES
    )
    joined_df = applied_df.join(funded_df, [*SHEET_KEYS, "theme", "metric"])
    return joined_df.select(
        *SHEET_KEYS, "applied_row", "funded_row", "theme", "metric", "applied", "funded"
    )


def _funding_rate(funded: Column, applied: Column) -> Column:
    return when(applied > 0, try_divide(funded, applied))


def compute_success_rates(
    metrics: DataFrame, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Compare group and theme funding rates across all workbooks. ``parity`` < 1 means the group's rate is lower."""
    group_counts = materialise(aggregate_stage_counts(metrics, ("strand",), grants))
    theme_rates = group_counts.groupBy("strand", "theme").agg(
        _funding_rate(F.sum("funded"), F.sum("applied")).alias("theme_rate")
    )
    return (
        group_counts.withColumn(
            "success_rate", _funding_rate(col("funded"), col("applied"))
        )
        .join(theme_rates, ["strand", "theme"])
        .withColumn("parity", try_divide("success_rate", "theme_rate"))
    )


def suppress_small_counts(counts: DataFrame, threshold: int = 5) -> DataFrame:
    """Set both counts to null in ``applied_vs_funded`` rows where either is below ``threshold``.

    A single suppressed row could be derived from its table's total, so the next smallest row is also suppressed in that
    case (secondary suppression). Each table is aggregated from one workbook, which bounds the window partition size.
    """
    is_small = F.least("applied", "funded") < threshold
    window = Window.partitionBy(*STRAND_KEYS, "theme").orderBy(
        is_small, "applied", "metric"
    )
    has_one_small_row = (
        count_if(is_small).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        == 1
    )
    status = (
        when(is_small, "small")
        .when(has_one_small_row & (row_number().over(window) == 1), "paired")
        .otherwise("shown")
    )
    masked_counts = [
        when(col("status") == "shown", col(name)).alias(name)
        for name in ("applied", "funded")
    ]
    return counts.withColumn("status", status).select(
        *STRAND_KEYS, "theme", "metric", "status", *masked_counts
    )


def run_applied_vs_funded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish applied and funded counts of the diversity themes, by strand."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    report = applied_vs_funded(clean_metric_sheets(raw_df, grants), grants)
    return publish_by_theme(
        report, table_folder(spark, output_dir, "applied_vs_funded"), "strand"
    )


def run_paired_inner_join(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Inner join applied and funded rows within each sheet, for every theme with a stage suffix."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return join_applied_to_funded(clean_metric_sheets(raw_df, grants))


def run_diversity_success_rates(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Compare the funding rates of applicant groups, using the latest workbook of each return."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    raw_df = filter_latest_workbook_rows(raw_df)
    return compute_success_rates(clean_metric_sheets(raw_df, grants), grants)


def run_diversity_safe_release(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Return the diversity tables with small counts suppressed."""
    raw_df = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return suppress_small_counts(
        applied_vs_funded(clean_metric_sheets(raw_df, grants), grants)
    )
