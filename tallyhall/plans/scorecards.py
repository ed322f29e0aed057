"""Dashboard KPIs: theme table cell lookups, KPIs aggregated from those cells, and page panels.

The cells and panels to display are passed in as DataFrames of any size, so the query plan is the same for six requests
as for millions. Jobs accept either the path to a Parquet table or a list of records from the settings.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    bround,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.functions import once
from tallyhall.functions.dates import timestamp_ntz_literal
from tallyhall.functions.numbers import format_number_label, total, truncated_sum
from tallyhall.functions.similarity import name_score, meets_score_threshold
from tallyhall.functions.text import match_key
from tallyhall.operators.reshape import (
    align_measures,
    melt,
    pivot_aggregates,
    build_report_grid,
)
from tallyhall.plans.grants import (
    SHEET_KEYS,
    THEME_TABLE_KEYS,
    area_metrics,
    clean_metric_sheets,
    metric_value,
    aggregate_metric_values,
    filter_standard_themes,
    read_theme_tables,
    run_theme_tables,
    theme_tables,
)
from tallyhall.plans.media import union_feeds
from tallyhall.plans.programme import (
    apply_overrides,
    compute_headline_figures,
    read_overrides,
    transpose_kpis,
)
from tallyhall.settings import (
    GRANTS,
    MEDIA,
    PLATFORMS,
    Cell,
    GrantSettings,
    MediaSettings,
    Panel,
    Term,
)
from tallyhall.sinks.published import publish_csv, table_folder
from tallyhall.sources.tables import SCHEMAS, read_inbox
from tallyhall.workspace import (
    run_concurrently,
    materialise,
    resolve_output_folder,
    repartition_by_rows,
)

KPI_DEFINITIONS = (
    Term("advice_sessions", "ADVICE", "Sessions offered"),
    Term("applications", "BIDS", "Eligible bids"),
    Term("funded", "DECISIONS", "Groups funded"),
    Term("funded", "DECISIONS", "Individuals funded"),
    Term(
        "awarded", "DECISIONS", "Group awards (£)", ("Group awards(£)", "Group awards")
    ),
    Term(
        "awarded",
        "DECISIONS",
        "Individual awards (£)",
        ("Individual awards(£)", "Individual awards"),
    ),
    Term("funding", "INVESTMENT", "Council money"),
    Term("funding", "INVESTMENT", "Other money"),
    Term("workforce", "WORKFORCE", "Artists"),
    Term("workforce", "WORKFORCE", "Helpers"),
    Term("audience", "AUDIENCE", "Spectators"),
    Term("audience", "AUDIENCE", "Learners"),
    Term("audience", "AUDIENCE", "Remote viewers"),
)
STRAND_KPI_DEFINITIONS = tuple(
    term for term in KPI_DEFINITIONS if term.kpi != "awarded"
)
CELL_REQUESTS = (
    Cell("BIDS", "Sum requested (£)"),
    Cell("BIDS", "Bids by individuals"),
    Cell("DECISIONS", "Group awards (£)"),
    Cell("WORKFORCE", "Total"),
    Cell("WEB/PORTAL USE", "Forms sent"),
    Cell("AUDIENCE", "Listeners"),
)
# Panels that show the total of a whole theme.
THEME_PANELS = {
    "outputs": "OUTPUTS - FUNDED",
    "art_forms": "ART FORM - FUNDED",
    "priority_groups": "PRIORITY GROUPS - FUNDED",
}
MONEY_PANELS = ("funding", "awarded")
# Maps each social panel to the weekly measure it sums.
SOCIAL_PANELS = {
    "social_engagements": "engagements_total",
    "social_audience_gained": "audience_gained_total",
    "social_impressions": "impressions_total",
}
PANELS = (
    Panel("total_events"),
    Panel("in_person_attendances"),
    Panel("tickets_sold"),
    Panel("total_school_engagements"),
    Panel("unique_schools"),
    Panel("percent_engaged", "%"),
    Panel("pupil_engagements"),
    Panel("total_confirmed_volunteers"),
    Panel("volunteer_hours"),
    Panel("total_media"),
    Panel("total_editorial_articles"),
    Panel("social_engagements"),
    Panel("social_audience_gained"),
    Panel("social_impressions"),
)
_RECORD_SCHEMAS = {
    Cell: pa.schema({"theme": pa.string(), "metric": pa.string()}),
    Term: pa.schema(
        {
            "kpi": pa.string(),
            "theme": pa.string(),
            "metric": pa.string(),
            "aliases": pa.list_(pa.utf8()),
        }
    ),
    Panel: pa.schema({"panel": pa.string(), "suffix": pa.string()}),
}
PAGE_REQUESTS_SCHEMA = "workbook_id bigint, scheme string, theme string, metric string"


def load_record_table(
    spark: SparkSession, record_type: type, records: Sequence[tuple] | str
) -> DataFrame:
    """Load ``Cell``, ``Term`` or ``Panel`` records into a DataFrame from a sequence or a Parquet path."""
    if isinstance(records, str):
        return spark.read.schema(
            from_arrow_schema(_RECORD_SCHEMAS[record_type])
        ).parquet(records)
    rows = [record_type(*record)._asdict() for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _RECORD_SCHEMAS[record_type])
    )


# --- KPI aggregation ---


def _explode_term_aliases(definitions: DataFrame) -> DataFrame:
    """Explode each KPI term into one row per accepted ``metric`` name, including its aliases."""
    metric_names = array_union(array("metric"), coalesce("aliases", array()))
    term = struct("theme", "metric").alias("term")
    return definitions.select(
        "kpi", term, "theme", explode(metric_names).alias("metric")
    )


def add_up_figures(
    sheets: DataFrame, terms: DataFrame, definitions: DataFrame, term_value: Column
) -> DataFrame:
    """Compute every KPI for each row of ``sheets``. A KPI is null if any of its metrics has no name or alias match.

    ``terms`` holds the matched rows, and ``term_value`` aggregates the rows for one metric label.
    A single shuffle by workbook covers that aggregation, the KPI sums and any later sum within a workbook.
    ``sheets`` is counted to size the shuffle, so it should be cheap to read.
    """
    term_counts = definitions.groupBy("kpi").agg(
        size(collect_set(struct("theme", "metric"))).alias("terms_needed")
    )
    kpi_keys = [*sheets.columns, "kpi"]
    has_all_terms = count("term") == F.max("terms_needed")
    rows = terms.unionByName(
        build_report_grid(sheets, term_counts), allowMissingColumns=True
    )
    # A sheet has at most one group per name or alias plus one per KPI, and every KPI has at least one metric name.
    max_groups = 2 * sheets.count() * _explode_term_aliases(definitions).count()
    return (
        repartition_by_rows(rows, max_groups, "workbook_id")
        .groupBy(*kpi_keys, "term", "metric", "terms_needed")
        .agg(term_value.alias("value"))
        .groupBy(*kpi_keys, "term", "terms_needed")
        .agg(F.sum("value").alias("value"))
        .groupBy(*kpi_keys)
        .agg(when(has_all_terms, F.sum("value")).alias("value"))
    )


def _distinct_sheets(metrics: DataFrame) -> DataFrame:
    return metrics.select(*SHEET_KEYS, "strand").distinct()


def scheme_scorecard(
    metrics: DataFrame, definitions: DataFrame, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Compute every KPI per sheet, flagging incomplete KPIs as ``missing`` instead of returning a partial sum."""
    terms = metrics.join(
        filter_standard_themes(_explode_term_aliases(definitions), grants),
        ["theme", "metric"],
    )
    kpis = add_up_figures(
        materialise(_distinct_sheets(metrics)), terms, definitions, metric_value()
    )
    return kpis.drop("strand").withColumn("missing", isnull("value"))


def strand_scorecard(
    metrics: DataFrame,
    wards: DataFrame,
    definitions: DataFrame,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Roll up scheme KPIs by strand, along with the activities matched to a ward.

    Both share one materialised DataFrame: the few relevant metric rows plus an unlabelled placeholder row per sheet.
    """
    keys = ["workbook_id", "strand"]
    is_activity = col("theme") == grants.activity_theme
    with_terms = metrics.join(
        filter_standard_themes(_explode_term_aliases(definitions), grants),
        ["theme", "metric"],
        "left",
    )
    relevant_rows = with_terms.where(isnotnull("term") | is_activity)
    staged = materialise(
        relevant_rows.unionByName(_distinct_sheets(metrics), allowMissingColumns=True)
    )
    sheets = staged.where(isnull("theme")).select(*SHEET_KEYS, "strand")
    kpis, ward_metrics = run_concurrently(
        metrics.sparkSession,
        partial(
            add_up_figures,
            sheets,
            staged.where(isnotnull("term")),
            definitions,
            metric_value(),
        ),
        partial(
            area_metrics, staged.where(is_activity), wards, grants, keep=["strand"]
        ),
    )
    activities = ward_metrics.select(*keys, "value").unionByName(
        sheets.select(*keys, lit(0).alias("value"))
    )
    return align_measures(
        [kpis.drop("scheme"), activities.withColumn("kpi", lit("ward_activities"))],
        [*keys, "kpi"],
    )


def run_scheme_scorecard(
    spark: SparkSession,
    data_dir: str,
    definitions: Sequence[Term] | str = KPI_DEFINITIONS,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Compute the headline KPIs for every scheme."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return scheme_scorecard(
        clean_metric_sheets(rows, grants),
        load_record_table(spark, Term, definitions),
        grants,
    )


def run_strand_scorecard(
    spark: SparkSession,
    data_dir: str,
    definitions: Sequence[Term] | str = STRAND_KPI_DEFINITIONS,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Compute the headline KPIs for every strand."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    return strand_scorecard(
        clean_metric_sheets(rows, grants),
        wards,
        load_record_table(spark, Term, definitions),
        grants,
    )


# --- Lookups ---


def look_up_cells(values: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested cell's ``value`` and a ``status`` of ``found``, ``no_metric`` or ``no_theme``."""
    themes = (
        values.select(*THEME_TABLE_KEYS).distinct().withColumn("has_theme", lit(True))
    )
    status = (
        when(isnotnull("value"), "found")
        .when(col("has_theme"), "no_metric")
        .otherwise("no_theme")
    )
    return (
        requests.join(
            values.select(*THEME_TABLE_KEYS, "metric", "value"),
            [*THEME_TABLE_KEYS, "metric"],
            "left",
        )
        .join(themes, list(THEME_TABLE_KEYS), "left")
        .select(*THEME_TABLE_KEYS, "metric", "value", status.alias("status"))
    )


def kpi_lookup(
    metrics: DataFrame, requests: DataFrame, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Look up every requested ``theme`` and ``metric`` in every sheet that has theme tables."""
    standard_metrics = filter_standard_themes(metrics, grants)
    cells = requests.select("theme", "metric").distinct()
    values = materialise(
        aggregate_metric_values(standard_metrics.join(cells, "theme", "left_semi"))
    )
    return look_up_cells(
        values,
        build_report_grid(standard_metrics.select(*SHEET_KEYS).distinct(), cells),
    )


def suggest_lookup_repairs(
    tables: DataFrame, requests: DataFrame, min_score: float = 90
) -> DataFrame:
    """Return the requests not found in the theme ``tables``, each with its best fuzzy match, if any.

    Candidates are unrequested metrics in the same table; ties go to the label that sorts first. Each table comes from
    one spreadsheet, which bounds the candidates per request regardless of the number of requests.
    """
    cell_keys = [*THEME_TABLE_KEYS, "metric"]
    requested = requests.select(*cell_keys).distinct().withColumn("asked", lit(True))
    cells = materialise(
        requested.join(tables.select(*cell_keys, "value"), cell_keys, "full")
    )
    label = when(
        isnull("asked"), struct("metric", "value", match_key("metric").alias("key"))
    )
    candidates = (
        cells.where(isnotnull("value"))
        .groupBy(*THEME_TABLE_KEYS)
        .agg(collect_list(label).alias("spare"))
    )

    def score_candidate(candidate: Column) -> Column:
        return struct(
            (-name_score("key", candidate.key)).alias("cost"), candidate.alias("label")
        )

    close_matches = F.filter(
        "spare",
        lambda candidate: meets_score_threshold("key", candidate.key, min_score),
    )
    status = (
        when(isnull("spare"), "no_theme")
        .when(isnull("best"), "no_metric")
        .otherwise("drifted")
    )
    return (
        cells.where(isnull("value"))
        .select(*cell_keys, match_key("metric").alias("key"))
        .join(candidates, list(THEME_TABLE_KEYS), "left")
        .withColumn("best", once(array_min(transform(close_matches, score_candidate))))
        .select(
            *cell_keys,
            status.alias("status"),
            col("best.label.metric").alias("suggestion"),
            (-col("best.cost")).alias("score"),
            "best.label.value",
        )
    )


def run_kpi_lookup(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[Cell] | str = CELL_REQUESTS,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Look up a list of cells in every scheme's tables and flag failed lookups."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    return kpi_lookup(
        clean_metric_sheets(rows, grants),
        load_record_table(spark, Cell, requests),
        grants,
    )


def run_lookup_repair(
    spark: SparkSession, data_dir: str, grants: GrantSettings = GRANTS
) -> DataFrame:
    """Find the failed lookups in the ``page_requests`` table and suggest a replacement label for each."""
    rows = spark.read.schema(SCHEMAS["grant_rows"]).parquet(
        f"{data_dir}/grant_rows.parquet"
    )
    requests = spark.read.schema(PAGE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/page_requests.parquet"
    )
    return suggest_lookup_repairs(
        theme_tables(clean_metric_sheets(rows, grants), grants), requests
    )


# --- Pages ---


def build_scheme_panels(
    tables: DataFrame,
    definitions: DataFrame,
    theme_panels: Mapping[str, str] = THEME_PANELS,
) -> DataFrame:
    """Compute the value and display label of every panel for each sheet in the theme ``tables``."""
    kpi_metrics = (
        _explode_term_aliases(definitions)
        .select("theme", "metric", col("metric").alias("wanted"))
        .distinct()
    )
    # Scan the theme tables once. Non-KPI cells collapse to one row per table, which preserves the table's total.
    cells = materialise(
        tables.join(kpi_metrics, ["theme", "metric"], "left")
        .groupBy(*THEME_TABLE_KEYS, col("wanted").alias("metric"))
        .agg(F.max("value").alias("value"), F.max("row_total").alias("row_total"))
    )
    sheets = materialise(
        cells.groupBy(*SHEET_KEYS).agg(
            *pivot_aggregates("theme", "row_total", theme_panels, F.max)
        )
    )
    terms = cells.join(_explode_term_aliases(definitions), ["theme", "metric"])
    kpis = add_up_figures(
        sheets.select(*SHEET_KEYS), terms, definitions, F.max("value")
    )
    panels = melt(
        sheets, SHEET_KEYS, {panel: panel for panel in theme_panels}, "panel"
    ).union(kpis)
    currency = when(col("panel").isin(*MONEY_PANELS), "£").otherwise("")
    return panels.withColumn("label", format_number_label("value", prefix=currency))


def build_ticket_panel(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("programme_id").agg(
        total("ticket_count").alias("tickets_sold")
    )


def build_social_panels(social: DataFrame) -> DataFrame:
    """Sum each programme's social measures across individual platforms, excluding combined exports."""
    is_single_platform = col("platform").isin(*PLATFORMS)
    sums = (
        total(when(is_single_platform, col(measure))).alias(panel)
        for panel, measure in SOCIAL_PANELS.items()
    )
    return social.groupBy("programme_id").agg(*sums)


def summarise_programme_activity(
    events: DataFrame,
    tickets: DataFrame,
    school_events: DataFrame,
    shifts: DataFrame,
    feeds: DataFrame,
    social: DataFrame,
    media: MediaSettings = MEDIA,
) -> DataFrame:
    """Aggregate the activity sources into one row of headline KPIs per programme."""
    in_period = col("news_date").between(
        timestamp_ntz_literal(media.start), timestamp_ntz_literal(media.end)
    )
    aggregates = [
        events.groupBy("programme_id").agg(
            total("in_person").alias("in_person_attendances")
        ),
        build_ticket_panel(tickets),
        school_events.groupBy("programme_id").agg(
            truncated_sum("pupil_count").alias("pupil_engagements")
        ),
        shifts.groupBy("programme_id").agg(
            total("volunteer_hours").alias("volunteer_hours")
        ),
        feeds.groupBy("programme_id").agg(
            count(when(in_period, col("news_headline"))).alias("total_media")
        ),
        build_social_panels(social),
    ]
    return align_measures(aggregates, ["programme_id"])


def programme_pages(
    programmes: DataFrame,
    headlines: DataFrame,
    activity: DataFrame,
    school_count: int,
    panels: DataFrame,
) -> DataFrame:
    """Compute each panel's value and label for every programme in ``programmes``, ``headlines`` or ``activity``.

    Missing ``activity`` KPIs default to 0. Other missing KPIs stay null.
    """
    kpis = align_measures(
        [programmes, headlines, activity], ["programme_id"], F.max
    ).fillna(0, activity.columns[1:])
    percent_engaged = try_divide(
        col("unique_schools").cast("decimal(19,0)") * 100, lit(school_count)
    )
    kpis = kpis.withColumn("percent_engaged", bround(percent_engaged, 2))
    kpi_map = create_map(
        *(
            expr
            for name in kpis.columns[1:]
            for expr in (lit(name), col(name).cast("double"))
        )
    )
    return (
        build_report_grid(kpis.select("programme_id", kpi_map.alias("figures")), panels)
        .withColumn("value", try_element_at("figures", "panel"))
        .withColumn(
            "label", format_number_label("value", suffix=coalesce("suffix", lit("")))
        )
        .select("programme_id", "panel", "value", "label")
    )


def run_site_data_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    definitions: Sequence[Term] | str = KPI_DEFINITIONS,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Publish the theme tables, read them back, and build every scheme page's panels from the published data."""
    output_path = resolve_output_folder(spark, output_dir)
    run_theme_tables(spark, data_dir, output_path, grants)
    return build_scheme_panels(
        read_theme_tables(spark, f"{output_path}/theme_tables"),
        load_record_table(spark, Term, definitions),
    )


def run_programme_page_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    panels: Sequence[Panel] | str = PANELS,
    media: MediaSettings = MEDIA,
) -> DataFrame:
    """Publish the labelled panels of every programme's page."""
    events = spark.read.schema(SCHEMAS["events_by_ward"]).parquet(
        f"{data_dir}/events_by_ward.parquet"
    )
    tickets = spark.read.schema(SCHEMAS["tickets_by_date"]).parquet(
        f"{data_dir}/tickets_by_date.parquet"
    )
    school_events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    volunteers = spark.read.schema(SCHEMAS["volunteers_by_ward"]).parquet(
        f"{data_dir}/volunteers_by_ward.parquet"
    )
    shifts = spark.read.schema(SCHEMAS["volunteer_shifts"]).parquet(
        f"{data_dir}/volunteer_shifts.parquet"
    )
    current_feed = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic_feed = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    social = spark.read.schema(SCHEMAS["social_weekly"]).parquet(
        f"{data_dir}/social_weekly.parquet"
    )
    inbox = read_inbox(spark, f"{data_dir}/source_files")

    headlines = transpose_kpis(
        apply_overrides(
            compute_headline_figures(events, volunteers, school_events),
            read_overrides(inbox),
        )
    )
    activity = summarise_programme_activity(
        events,
        tickets,
        school_events,
        shifts,
        union_feeds(current_feed, historic_feed),
        social,
        media,
    )
    programmes = inbox.select("programme_id").dropna()
    pages = programme_pages(
        programmes,
        headlines,
        activity,
        schools.count(),
        load_record_table(spark, Panel, panels),
    )

    return publish_csv(pages, table_folder(spark, output_dir, "programme_pages"))
