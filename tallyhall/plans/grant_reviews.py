"""Grant return reviews: data quality audits, revision tracking, label alias grouping and scheme clustering.

A yearly return is saved repeatedly, each time as a new workbook. Audits use exact decimal arithmetic, so floating-point
error never causes a false positive and even the smallest restatement is detected.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from tallyhall.functions import once
from tallyhall.functions.numbers import (
    cell_number,
    exact_row_sum,
    exact_sum,
    finite_or_null,
    row_total,
    total,
)
from tallyhall.functions.text import match_key
from tallyhall.operators.components import connected_components
from tallyhall.operators.ranking import with_global_row_number
from tallyhall.operators.reshape import pivot_aggregates, explode_rows
from tallyhall.operators.similarity_join import find_edit_distance_links
from tallyhall.operators.skew import can_broadcast
from tallyhall.plans.grants import (
    ART_FORMS,
    RECENCY_COLUMNS,
    SHEET_KEYS,
    THEME_TABLE_KEYS,
    VERSION_KEYS,
    clean_metric_sheets,
    filter_latest_workbook_rows,
    get_latest_workbooks,
    get_labelled_rows,
    metric_value,
    filter_standard_themes,
    period_columns,
    filter_scheme_rows,
    get_workbook_versions,
)
from tallyhall.settings import GRANTS, GrantSettings
from tallyhall.sinks.published import publish_parquet, table_folder
from tallyhall.sinks.stored import KeyedTable
from tallyhall.sources.tables import SCHEMAS
from tallyhall.workspace import (
    run_concurrently,
    materialise,
    materialise_with_aggregates,
    resolve_output_folder,
    repartition_by_rows,
    temporary_stages,
)

FUNDING_THEME = "INVESTMENT"
FUNDING_METRICS = ("Council money", "Other money")
_REVISION_LABEL_KEYS = ("later", "metric", "theme", "scheme", "return_id", "earlier")
_CURRENT_METRICS_SCHEMA = """
    return_id bigint, scheme string, row_no bigint, workbook_id bigint, programme_id bigint,
    strand string, theme string, metric string, total double, saved_at timestamp_ntz"""


# --- Audits for silent data loss during cleaning and publishing ---


def find_invalid_cells(rows: DataFrame, grants: GrantSettings = GRANTS) -> DataFrame:
    """Find non-numeric and negative cells in scheme sheets, and missing labels in rows that contain a number."""
    parsed_columns = {name: col(f"{name}_number") for name in period_columns(rows)}
    has_number = coalesce(*parsed_columns.values()).isNotNull()

    def check_period_cell(name: str) -> Column:
        is_non_numeric = parsed_columns[name].isNull() & (trim(name, lit(" \t")) != "")
        return when(is_non_numeric, "not_number").when(
            parsed_columns[name] < 0, "negative"
        )

    problems = {
        name: when(isnull(name) & has_number, "no_label")
        for name in ("theme", "metric")
    }
    problems |= {name: check_period_cell(name) for name in parsed_columns}
    cells = explode_rows(
        {"column_name": lit(name), "problem": problem, "raw_value": col(name)}
        for name, problem in problems.items()
    )
    # Fast path: most rows have both labels and contain only a few digits, so one cheap check can skip them.
    is_trivially_valid = (
        isnotnull("theme")
        & isnotnull("metric")
        & concat_ws("", *parsed_columns).rlike(r"\A[0-9]{0,99}\z")
    )
    return (
        filter_scheme_rows(rows, grants)
        .filter(~is_trivially_valid)
        .withColumns({f"{name}_number": cell_number(name) for name in parsed_columns})
        .select("workbook_id", "sheet", "row_no", cells)
        .filter(isnotnull("problem"))
    )


def _compute_decimal_metrics(rows: DataFrame, grants: GrantSettings) -> DataFrame:
    """Return the cleaned rows with their periods summed as decimals, so 10000.10 + 20000.20 is exactly 30000.30."""
    periods = period_columns(rows)
    parsed_rows = get_labelled_rows(rows, grants).withColumns(
        {name: cell_number(name) for name in periods}
    )
    return parsed_rows.select(
        *THEME_TABLE_KEYS,
        "row_no",
        "metric",
        once(exact_row_sum(periods)).alias("total"),
    )


def subtotal_audit(rows: DataFrame, grants: GrantSettings = GRANTS) -> DataFrame:
    """For each theme with a manually entered Total row, compare the last such total with the sum of its metric rows."""
    is_subtotal = col("is_subtotal")
    stated_total = max_by("total", when(is_subtotal, col("row_no")))
    metric_total = when(~is_subtotal, col("total"))
    return (
        _compute_decimal_metrics(rows, grants)
        .withColumn("is_subtotal", col("metric").rlike(r"(?i)\A *+total\z"))
        .groupBy(*THEME_TABLE_KEYS)
        .agg(
            count_if(~is_subtotal).alias("metric_rows"),
            stated_total.alias("stated"),
            exact_sum(metric_total).alias("computed"),
            exact_sum(-metric_total, start=stated_total).alias("difference"),
        )
        .filter(isnotnull("stated"))
        .withColumn("ok", col("difference") == 0)
    )


def reconcile_totals(rows: DataFrame, grants: GrantSettings = GRANTS) -> DataFrame:
    """Check that each sheet's theme tables match the total of its cleaned rows within rounding tolerance."""
    periods = period_columns(rows)
    parsed_rows = get_labelled_rows(rows, grants).withColumns(
        {name: cell_number(name) for name in periods}
    )
    return (
        filter_standard_themes(parsed_rows, grants)
        .select(
            *THEME_TABLE_KEYS,
            "metric",
            row_total(periods).alias("total"),
            once(exact_row_sum(periods)).alias("typed"),
        )
        .groupBy(*THEME_TABLE_KEYS, "metric")
        .agg(
            count("*").alias("rows"),
            exact_sum("typed").alias("typed"),
            metric_value().alias("value"),
        )
        .groupBy(*SHEET_KEYS)
        .agg(
            F.sum("rows").alias("source_rows"),
            count("*").alias("published_cells"),
            exact_sum("typed").alias("expected"),
            total("value").alias("actual"),
            exact_sum(-col("typed"), start=total("value")).alias("difference"),
        )
        .withColumn("ok", F.abs("difference") <= 0.5 * col("published_cells"))
    )


def run_grant_cell_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Write every invalid workbook cell to a quarantine table."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return publish_parquet(
        find_invalid_cells(rows, grants),
        table_folder(spark, output_dir, "quarantine/grant_cells"),
    )


def run_subtotal_audit(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Check manually entered Total rows against the sum of their metrics."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return subtotal_audit(rows, grants)


def run_reconcile_totals(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Check each sheet's theme tables against its cleaned rows."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return reconcile_totals(rows, grants)


# --- Revisions ---


def pair_consecutive_workbooks(rows: DataFrame) -> DataFrame:
    """Pair each return's consecutive workbooks as ``earlier`` and ``later``, with the row count of each.

    Pairing uses a distributed global row number, so a return with very many versions never has to fit in one task.
    """
    row_counts = get_workbook_versions(rows, count("*").alias("rows"))
    versions = with_global_row_number(
        row_counts, [col(name) for name in ("return_id", *RECENCY_COLUMNS)]
    ).drop("saved_at")
    earlier, later = (
        versions.withColumnsRenamed({"workbook_id": side, "rows": f"{side}_rows"})
        for side in ("earlier", "later")
    )
    return (
        earlier.withColumn("position", col("position") + 1)
        .join(later, ["return_id", "position"])
        .drop("position")
    )


def _filter_change_candidates(
    revision_rows: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Keep all rows of labels that are duplicated in either workbook, or whose old value was changed or removed.

    A label's old rows sort before its new ones. The window functions take plain column references, because Spark would
    store any other expression in every row that it sorts.
    """
    ordered_window = Window.partitionBy(*_REVISION_LABEL_KEYS).orderBy(desc("is_old"))
    label_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_old = first("is_old").over(label_window)
    has_new = ~last("is_old").over(label_window)
    is_candidate = count("*").over(label_window) > has_old.cast("int") + has_new.cast(
        "int"
    )
    for period in periods:
        old_value = when(has_old, first(period).over(label_window))
        new_value = when(has_new, last(period).over(label_window))
        is_candidate |= old_value.isNotNull() & ~old_value.eqNullSafe(new_value)
    return (
        revision_rows.withColumn("in_doubt", is_candidate)
        .filter(col("in_doubt"))
        .drop("in_doubt")
    )


def diff_revisions(rows: DataFrame, grants: GrantSettings = GRANTS) -> DataFrame:
    """Find values reported in one workbook that the return's next workbook restated or removed.

    Each row is joined to the revisions it belongs to, as the old or the new side, so a single aggregation
    compares them and returns that were never revised are dropped before the shuffle.

    A label's exact sums take several times the memory of its rows, and few labels repeat. So the rows are shuffled
    unaggregated, into partitions sized by row count, and only labels that may have changed are aggregated.
    """
    is_old = col("workbook_id").eqNullSafe(col("earlier"))
    revision_sides, stats = materialise_with_aggregates(
        pair_consecutive_workbooks(rows).withColumn(
            "workbook_id", explode(array("earlier", "later"))
        ),
        rows=total(when(is_old, col("earlier_rows")).otherwise(col("later_rows"))),
    )
    periods = period_columns(rows)
    parsed_rows = get_labelled_rows(rows, grants).withColumns(
        {name: cell_number(name) for name in periods}
    )
    # A workbook is in at most two revisions, so a hash join takes far less memory than sorting its rows.
    build_side = (
        revision_sides
        if can_broadcast(revision_sides)
        else revision_sides.hint("shuffle_hash")
    )
    revision_rows = parsed_rows.join(build_side, VERSION_KEYS).select(
        *_REVISION_LABEL_KEYS, is_old.alias("is_old"), *periods
    )
    partitioned_rows = repartition_by_rows(
        revision_rows, stats["rows"], "return_id", "later", "scheme", "theme"
    )

    def sum_period(period: str, old: bool) -> Column:
        value = when(col("is_old") == old, col(period))
        return when(count(value) > 0, exact_sum(value))

    period_values = explode_rows(
        {
            "period": lit(period_number),
            "old_value": sum_period(name, old=True),
            "new_value": sum_period(name, old=False),
        }
        for period_number, name in enumerate(periods, start=1)
    )
    return (
        _filter_change_candidates(partitioned_rows, periods)
        .groupBy(*_REVISION_LABEL_KEYS)
        .agg(period_values)
        .filter(isnotnull("old_value") & ~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "return_id",
            col("later").alias("workbook_id"),
            "scheme",
            "theme",
            "metric",
            "period",
            col("earlier").alias("previous_workbook_id"),
            "old_value",
            "new_value",
            when(isnull("new_value"), "removed").otherwise("restated").alias("change"),
        )
    )


def compute_quarterly_accrual(
    rows: DataFrame,
    grants: GrantSettings = GRANTS,
    theme: str = FUNDING_THEME,
    metrics: Sequence[str] = FUNDING_METRICS,
) -> DataFrame:
    """Compute funding and its running total per programme, strand and period, from each return's latest workbook."""
    periods = period_columns(rows)
    amounts = [exact_sum(name).alias(name) for name in periods]
    cell_counts = [count(name).alias(f"{name}_cells") for name in periods]
    quarters = explode_rows(
        {
            "period": lit(period_number),
            "reported_cells": col(f"{name}_cells"),
            "funding": col(name),
            "cumulative_funding": exact_row_sum(periods[:period_number]),
        }
        for period_number, name in enumerate(periods, start=1)
    )
    return (
        get_labelled_rows(filter_latest_workbook_rows(rows), grants)
        .filter((col("theme") == theme) & col("metric").isin(*metrics))
        .withColumns({name: cell_number(name) for name in periods})
        .groupBy("programme_id", "strand")
        .agg(*amounts, *cell_counts)
        .select("programme_id", "strand", quarters)
    )


class CurrentMetricsTable:
    """A persisted table of the cleaned rows of each return's latest workbook, keyed by ``return_id``.

    Each return also has a marker row with a null scheme that records when its workbook was saved. The marker is used
    to reject older workbooks, even if the latest one has no usable rows.
    """

    def __init__(self, spark: SparkSession, path: str, grants: GrantSettings = GRANTS):
        self.table = KeyedTable(
            spark, path, _CURRENT_METRICS_SCHEMA, ["return_id"], compact_after=8
        )
        self.grants = grants

    def merge(self, workbooks: DataFrame) -> None:
        """Upsert complete workbooks, writing only returns that have a newer one. Idempotent and order-independent."""
        stored_markers = self.table.all_versions().filter(isnull("scheme"))
        stored_versions = stored_markers.groupBy("return_id").agg(
            F.max(struct(*RECENCY_COLUMNS)).alias("held")
        )
        with temporary_stages(workbooks.sparkSession):
            new_markers, stats = materialise_with_aggregates(
                get_latest_workbooks(workbooks)
                .join(stored_versions, "return_id", "left")
                .filter(isnull("held") | (struct(*RECENCY_COLUMNS) > col("held")))
                .drop("held"),
                returns=count("*"),
            )
            if stats["returns"]:
                newer_workbooks = workbooks.join(new_markers, VERSION_KEYS, "left_semi")
                cleaned_rows = clean_metric_sheets(
                    newer_workbooks, self.grants, keep=["return_id", "programme_id"]
                )
                self.table.upsert(
                    cleaned_rows.unionByName(new_markers, allowMissingColumns=True),
                    self.table.next_number(),
                )

    def read(self) -> DataFrame:
        return self.table.read().filter(isnotnull("scheme")).drop("saved_at")


def run_grant_quarterly_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Upsert the workbooks into the current metrics table in the given number of batches, and return the table."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    metrics_table = CurrentMetricsTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_metrics", grants
    )
    for batch_index in range(batches):
        metrics_table.merge(
            rows.filter(pmod(xxhash64("workbook_id"), lit(batches)) == batch_index)
        )
    return metrics_table.read()


def run_grant_revision_diff(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """List reported figures that a later workbook changed or removed."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return diff_revisions(rows, grants)


def run_grant_quarterly_accrual(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Show how each programme's funding accrues through the year."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return compute_quarterly_accrual(rows, grants)


# --- Metric label aliases ---


def _node_id(key_column: str) -> Column:
    """Build a graph node ID from a match key and its theme. Match keys never contain ``|``, so IDs cannot collide."""
    return concat(key_column, lit("|"), "theme")


def metric_alias_groups(
    metrics: DataFrame, grants: GrantSettings = GRANTS, min_score: float = 90
) -> DataFrame:
    """Group each theme's labels transitively by edit distance, using each group's most frequent label as canonical."""
    labels = materialise(
        metrics.filter(~col("theme").isin(*grants.ward_themes))
        .groupBy("theme", "metric")
        .agg(count("*").alias("row_count"), match_key("metric").alias("key"))
    )
    links = find_edit_distance_links(
        labels.select("theme", "key").distinct(), min_score, by=["theme"]
    )
    edges = links.select(
        _node_id("probe").alias("one"), _node_id("target").alias("other")
    )
    # A label with no letters or digits matches nothing, so it forms its own group, keyed by its raw text.
    singleton_group = when(col("key") == "", col("metric"))
    members = (
        labels.withColumn("node", _node_id("key"))
        .join(connected_components(edges), "node", "left")
        .withColumn("group", coalesce(singleton_group, "component", "node"))
    )
    groups = members.groupBy("theme", "group").agg(
        F.min(struct(-col("row_count"), "metric")).metric.alias("canonical"),
        count("*").alias("group_size"),
    )
    return members.join(groups, ["theme", "group"]).select(
        "theme", "metric", "row_count", "canonical", "group_size"
    )


def run_metric_alias_groups(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Group spelling variants of metric labels and suggest a canonical label for each group."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return metric_alias_groups(clean_metric_sheets(rows, grants), grants)


# --- Scheme segmentation ---


def compute_art_form_shares(metrics: DataFrame) -> DataFrame:
    """Compute each art form's share for every sheet that has ``applications``. Negative counts are clamped to 0."""
    counts = pivot_aggregates(
        "metric", "total", ART_FORMS, lambda value: greatest(exact_sum(value), lit(0.0))
    )
    return (
        metrics.filter(col("theme") == "ART FORM - APPLIED")
        .groupBy(*SHEET_KEYS)
        .agg(*counts)
        .withColumn("applications", row_total(ART_FORMS))
        .filter(finite_or_null("applications") > 0)
        .withColumns({form: try_divide(form, "applications") for form in ART_FORMS})
    )


def cluster_by_art_form(
    metrics: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each sheet a k-means ``segment`` and compute its ``distance`` from that segment's centroid.

    A single fit can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` fits is used.
    """
    shares, stats = materialise_with_aggregates(
        compute_art_form_shares(metrics), sheets=count("*")
    )
    if stats["sheets"]:
        features = shares.withColumn("features", array_to_vector(array(*ART_FORMS)))
        # The block solver fails when there are fewer distinct feature vectors than segments.
        fit_functions = [
            KMeans(k=num_segments, seed=seed, solver="row", predictionCol="segment").fit
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            metrics.sparkSession, *(partial(fit, features) for fit in fit_functions)
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)
    else:
        assignments = shares.withColumn("segment", lit(0))
    # One row per segment. Recomputed because the model's centroids are one iteration behind its final assignment.
    centroids = assignments.groupBy("segment").agg(
        *(avg(form).alias(f"mean_{form}") for form in ART_FORMS)
    )
    distance = sqrt(
        row_total((col(form) - col(f"mean_{form}")) ** 2 for form in ART_FORMS)
    )
    with_centroids = assignments.join(broadcast(centroids), "segment")
    return with_centroids.select(
        *SHEET_KEYS, "applications", "segment", distance.alias("distance")
    )


def run_scheme_art_form_segments(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Segment the schemes by each art form's share of applications."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return cluster_by_art_form(clean_metric_sheets(rows, grants))
