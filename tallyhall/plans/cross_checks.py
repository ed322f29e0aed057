"""Reconcile headline figures before publication against independent sources that no report uses."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tallyhall.functions.numbers import latest_value
from tallyhall.operators.reshape import align_measures, melt
from tallyhall.plans.inbox import event_records, read_ticket_records
from tallyhall.plans.programme import (
    apply_overrides,
    compute_headline_figure,
    read_overrides,
)
from tallyhall.plans.scorecards import (
    SOCIAL_PANELS,
    build_social_panels,
    build_ticket_panel,
)
from tallyhall.sources.tables import SCHEMAS, read_inbox

_EVENTS_TITLE = "Total events"


def _unpivot_panels(wide_dfs: list[DataFrame], value_column: str) -> DataFrame:
    """Unpivot and union tables with a column per panel into rows of ``programme_id``, ``panel`` and ``value_column``."""
    long_dfs = (
        melt(
            df,
            ["programme_id"],
            {name: name for name in df.columns[1:]},
            "panel",
            value_column,
        )
        for df in wide_dfs
    )
    return reduce(DataFrame.union, long_dfs)


def compute_control_figures(inbox: DataFrame, social: DataFrame) -> DataFrame:
    """Compute the ``control`` total per programme and panel from its independent source, or null if it has no value.

    Tickets come from the ward-level extracts, and social figures from the combined export. Event extracts hold
    running totals, so each file contributes only the last valid record of its latest date.
    """
    latest_event_counts = (
        event_records(inbox)
        .filter(col("status") == "ok")
        .groupBy("programme_id", "file_id")
        .agg(
            latest_value("event_count", "event_date", "record_no").alias("event_count")
        )
    )
    sources = [
        (latest_event_counts, {"total_events": "event_count"}),
        (read_ticket_records(inbox), {"tickets_sold": "ticket_count"}),
        (social.filter(col("platform") == "all"), SOCIAL_PANELS),
    ]
    control_totals = [
        df.groupBy("programme_id").agg(
            *(F.sum(measure).alias(panel) for panel, measure in panels.items())
        )
        for df, panels in sources
    ]
    return _unpivot_panels(control_totals, "control")


def compute_published_figures(
    events: DataFrame, tickets: DataFrame, social: DataFrame, inbox: DataFrame
) -> DataFrame:
    """Compute the event, ticket and social figures shown on the programme pages, with manual overrides applied."""
    headlines = apply_overrides(
        compute_headline_figure(events, _EVENTS_TITLE, "event_count"),
        read_overrides(inbox),
    )
    event_totals = headlines.filter(col("title") == _EVENTS_TITLE).select(
        "programme_id", col("value").alias("total_events")
    )
    return _unpivot_panels(
        [event_totals, build_ticket_panel(tickets), build_social_panels(social)],
        "published",
    )


def cross_check(published: DataFrame, controls: DataFrame) -> DataFrame:
    """Compare each control total with the published figure, adding their ``difference`` and a ``status``.

    Pages show 0 for a sum over no rows, so only the event total can be unpublished.
    """
    displayed_value = coalesce("published", when(col("panel") != "total_events", 0))
    status = (
        when(isnull("published"), "unpublished")
        .when(col("difference") == 0, "agrees")
        .otherwise("differs")
    )
    return (
        align_measures([published, controls], ["programme_id", "panel"], F.max)
        .filter(isnotnull("control"))
        .withColumn("published", displayed_value)
        .withColumn("difference", col("published") - col("control"))
        .withColumn("status", status)
    )


def run_headline_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each programme's event, ticket and social headline figures against the independent sources it delivered."""
    events = spark.read.schema(SCHEMAS["events_by_ward"]).parquet(
        f"{data_dir}/events_by_ward.parquet"
    )
    tickets = spark.read.schema(SCHEMAS["tickets_by_date"]).parquet(
        f"{data_dir}/tickets_by_date.parquet"
    )
    social = spark.read.schema(SCHEMAS["social_weekly"]).parquet(
        f"{data_dir}/social_weekly.parquet"
    )
    inbox = read_inbox(spark, f"{data_dir}/source_files")
    return cross_check(
        compute_published_figures(events, tickets, social, inbox),
        compute_control_figures(inbox, social),
    )
