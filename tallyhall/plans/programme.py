"""Programme reports on events, tickets, volunteers and ward activity, with manual overrides for headline figures."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhall.functions.dates import month_start
from tallyhall.functions.numbers import latest_value, row_total, total, whole_number
from tallyhall.functions.text import empty_to_null
from tallyhall.operators.ranking import get_latest_rows
from tallyhall.operators.reshape import (
    align_measures,
    explode_items,
    forward_fill_gaps,
    combine_scalar_aggregates,
    melt,
    pivot_aggregates,
    running_total,
    explode_rows,
)
from tallyhall.settings import MANUAL_FIGURES, PLATFORMS, ManualFigures
from tallyhall.sinks.published import publish_csv, table_folder
from tallyhall.sources.delimited import Field, read_records
from tallyhall.sources.tables import SCHEMAS, read_inbox

EVENT_MEASURES = ("event_count", "in_person", "online")

FUNNEL_STAGES = ("created", "applied", "offered", "confirmed")
SHIFT_MEASURES = (
    "volunteer_shifts",
    "volunteer_hours",
    "volunteer_event_shifts",
    "volunteer_event_hours",
)

OVERRIDE_FIELDS = (Field("title", "title"), Field("value", "hand_set", whole_number))
HEADLINE_TITLES = (
    "Total confirmed volunteers",
    "Total editorial articles",
    "Total events",
    "Total school engagements",
    "Unique schools",
)


# --- Events and tickets ---


def event_headlines(
    events: DataFrame, tickets: DataFrame, hand_set: ManualFigures = MANUAL_FIGURES
) -> DataFrame:
    """Return one row of event and ticket figures, using the historically published definitions.

    Orders are the count of box-office snapshots and tickets are their sum, even though each snapshot is cumulative.
    See ``latest_value_headlines`` for figures that account for this.
    """
    return combine_scalar_aggregates(
        events.agg(
            lit(hand_set.total_events).cast("bigint").alias("total_events"),
            total("in_person").alias("in_person_attendances"),
            total("online").alias("online_attendances"),
        ),
        tickets.agg(
            count("ticket_count").alias("ticket_orders"),
            total("ticket_count").alias("tickets_sold"),
        ),
    )


def unassigned_residual(events: DataFrame, wards: DataFrame) -> DataFrame:
    """Return the total, the amount matched to official ward codes and the residual per programme and measure."""
    measure_totals = explode_rows(
        {
            "measure": lit(name),
            "total": total(name),
            "placed": total(when(isnotnull("wd21cd"), col(name))),
        }
        for name in EVENT_MEASURES
    )
    return (
        events.join(wards, col("ward_code") == col("wd21cd"), "left")
        .groupBy("programme_id")
        .agg(measure_totals)
        .withColumn("residual", col("total") - col("placed"))
        .withColumn("residual_share", try_divide("residual", "total"))
    )


def ticket_monthly_flows(tickets: DataFrame) -> DataFrame:
    """Compute each venue's monthly sales as deltas of its running total. Months without a snapshot have zero sales."""
    monthly = (
        tickets.dropna(subset=["event_date", "ticket_count"])
        .groupBy("venue_id", month_start("event_date").alias("month"))
        .agg(
            F.max(struct("event_date", "ticket_count")).ticket_count.alias(
                "running_tickets"
            )
        )
    )
    previous_total = lag("running_tickets", default=0).over(
        Window.partitionBy("venue_id").orderBy("month")
    )
    flows = forward_fill_gaps(
        monthly.withColumn("sold", col("running_tickets") - previous_total),
        "month",
        "month",
        ["venue_id"],
    )
    sold = when(col("reported"), col("sold")).otherwise(0)
    return flows.select(
        "venue_id", "month", "reported", "running_tickets", sold.alias("tickets_sold")
    )


def run_event_headlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hand_set: ManualFigures = MANUAL_FIGURES,
) -> DataFrame:
    """Publish the headline figures for events, attendance and ticketing."""
    events = spark.read.schema(SCHEMAS["events_by_ward"]).parquet(
        f"{data_dir}/events_by_ward.parquet"
    )
    tickets = spark.read.schema(SCHEMAS["tickets_by_date"]).parquet(
        f"{data_dir}/tickets_by_date.parquet"
    )
    report = event_headlines(events, tickets, hand_set)
    return publish_csv(report, table_folder(spark, output_dir, "event_headlines"))


def run_unassigned_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events and attendances could not be matched to an official ward."""
    events = spark.read.schema(SCHEMAS["events_by_ward"]).parquet(
        f"{data_dir}/events_by_ward.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    return unassigned_residual(events, wards)


def run_ticket_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each venue's running ticket total into monthly sales."""
    tickets = spark.read.schema(SCHEMAS["tickets_by_date"]).parquet(
        f"{data_dir}/tickets_by_date.parquet"
    )
    return ticket_monthly_flows(tickets)


def latest_value_headlines(
    tickets: DataFrame, social: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Sum each venue's latest order and ticket counts and each account's latest audience per programme."""
    venues = tickets.groupBy("programme_id", "venue_id").agg(
        latest_value("order_count", "event_date").alias("ticket_orders"),
        latest_value("ticket_count", "event_date").alias("tickets_sold"),
    )
    accounts = (
        social.withColumn(
            "audience", when(col("platform").isin(*platforms), col("audience_last"))
        )
        .groupBy("programme_id", "account_id")
        .agg(latest_value("audience", "week_ending", "loaded_at").alias("audience"))
    )
    return align_measures(
        [venues.drop("venue_id"), accounts.drop("account_id")], ["programme_id"]
    )


def run_latest_value_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programme's current ticket and audience figures."""
    tickets = spark.read.schema(SCHEMAS["tickets_by_date"]).parquet(
        f"{data_dir}/tickets_by_date.parquet"
    )
    social = spark.read.schema(SCHEMAS["social_weekly"]).parquet(
        f"{data_dir}/social_weekly.parquet"
    )
    return latest_value_headlines(tickets, social)


# --- Volunteers ---


def volunteer_headlines(
    shifts: DataFrame, hand_set: ManualFigures = MANUAL_FIGURES
) -> DataFrame:
    """Return total volunteers, shifts and hours as title/value rows."""
    totals = shifts.agg(
        total("volunteer_shifts").alias("shifts"),
        total("volunteer_hours").alias("hours"),
    )
    columns_by_title = {
        "Total confirmed volunteers": lit(hand_set.confirmed_volunteers),
        "Total volunteer shifts completed": "shifts",
        "Total volunteer hours completed": "hours",
    }
    return melt(totals, [], columns_by_title)


def volunteer_funnel(volunteers: DataFrame) -> DataFrame:
    """Compute volunteer counts, drop-off and conversion rates per programme and recruitment stage."""
    stage_totals = [total(stage) for stage in FUNNEL_STAGES]
    stages = explode_rows(
        {
            "stage": lit(stage),
            "stage_no": lit(stage_no),
            "people": current,
            "before": previous,
            "start": stage_totals[0],
        }
        for stage_no, (stage, current, previous) in enumerate(
            zip(FUNNEL_STAGES, stage_totals, [lit(None), *stage_totals]), start=1
        )
    )
    return (
        volunteers.groupBy("programme_id")
        .agg(stages)
        .select(
            "programme_id",
            "stage",
            "stage_no",
            "people",
            (col("before") - col("people")).alias("lost"),
            try_divide("people", "before").alias("step_rate"),
            try_divide("people", "start").alias("overall_rate"),
        )
    )


def audit_running_totals(shifts: DataFrame) -> DataFrame:
    """Reconcile reported running totals against weekly amounts and summarise mismatches per team and measure."""
    reports = shifts.filter(isnotnull("week_ending") & isnotnull("team_id")).distinct()
    expected = reports.groupBy("team_id", "week_ending").agg(
        *(
            running_total(total(name), "week_ending", ["team_id"]).alias(
                f"expected_{name}"
            )
            for name in SHIFT_MEASURES
        )
    )

    def build_audit_aggregates(measure: str) -> dict[str, Column]:
        abs_diff = F.abs(col(f"cumulative_{measure}") - col(f"expected_{measure}"))
        return {
            "measure": lit(measure),
            "checked_rows": count(abs_diff),
            "bad_rows": count_if(abs_diff > 0),
            "first_bad_week": F.min(when(abs_diff > 0, col("week_ending"))),
            "largest_gap": coalesce(F.max(abs_diff), lit(0)),
        }

    comparison = reports.join(expected, ["team_id", "week_ending"])
    return comparison.groupBy("team_id").agg(
        explode_rows(map(build_audit_aggregates, SHIFT_MEASURES))
    )


def run_volunteers_by_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the recruitment funnel by ward as delivered."""
    volunteers = spark.read.schema(SCHEMAS["volunteers_by_ward"]).parquet(
        f"{data_dir}/volunteers_by_ward.parquet"
    )
    report = volunteers.withColumn("ward_code", empty_to_null("ward_code"))
    return publish_csv(report, table_folder(spark, output_dir, "volunteers_by_area"))


def run_volunteer_headlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hand_set: ManualFigures = MANUAL_FIGURES,
) -> DataFrame:
    """Publish the headline figures for volunteers, shifts and hours."""
    shifts = spark.read.schema(SCHEMAS["volunteer_shifts"]).parquet(
        f"{data_dir}/volunteer_shifts.parquet"
    )
    report = volunteer_headlines(shifts, hand_set)
    return publish_csv(report, table_folder(spark, output_dir, "volunteer_headlines"))


def run_volunteer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each programme's volunteer drop-off by recruitment stage."""
    volunteers = spark.read.schema(SCHEMAS["volunteers_by_ward"]).parquet(
        f"{data_dir}/volunteers_by_ward.parquet"
    )
    return volunteer_funnel(volunteers)


def run_volunteer_cumulative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's reported running totals against its weekly amounts."""
    shifts = spark.read.schema(SCHEMAS["volunteer_shifts"]).parquet(
        f"{data_dir}/volunteer_shifts.parquet"
    )
    return audit_running_totals(shifts)


# --- Activity by ward ---


def ward_profile(
    events: DataFrame,
    volunteers: DataFrame,
    school_events: DataFrame,
    schools: DataFrame,
    wards: DataFrame,
) -> DataFrame:
    """Aggregate events, attendances, volunteers and school engagements per programme and ward code, official or not."""
    keys = ["programme_id", "ward_code"]
    by_school = (
        explode_items(school_events, "school_list", "school_name")
        .groupBy("programme_id", "school_name")
        .agg(count("*").alias("school_engagements"))
        .join(schools, "school_name")
    )
    measures = [
        events.select(
            *keys,
            "event_count",
            row_total(["in_person", "online"]).alias("attendances"),
        ),
        volunteers.select(*keys, col("confirmed").alias("volunteers")),
        by_school.select(*keys, "school_engagements", lit(1).alias("schools_engaged")),
    ]
    profile = align_measures(measures, keys).filter(isnotnull("ward_code"))
    return profile.join(wards, col("ward_code") == col("wd21cd"), "left").select(
        *keys, col("wd21nm").alias("ward_name"), *profile.drop(*keys).columns
    )


def run_ward_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine events, volunteers and school engagements by programme and ward."""
    events = spark.read.schema(SCHEMAS["events_by_ward"]).parquet(
        f"{data_dir}/events_by_ward.parquet"
    )
    volunteers = spark.read.schema(SCHEMAS["volunteers_by_ward"]).parquet(
        f"{data_dir}/volunteers_by_ward.parquet"
    )
    school_events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    return ward_profile(events, volunteers, school_events, schools, wards)


# --- Manual overrides ---


def compute_headline_figure(df: DataFrame, title: str, measure: str) -> DataFrame:
    """Sum ``measure`` as the ``computed`` value of ``title`` for each programme in ``df``."""
    return df.groupBy("programme_id").agg(
        lit(title).alias("title"), total(measure).alias("computed")
    )


def compute_headline_figures(
    events: DataFrame, volunteers: DataFrame, school_events: DataFrame
) -> DataFrame:
    """Return the ``computed`` value of each title for the programmes present in its source table."""
    figures = [
        compute_headline_figure(events, "Total events", "event_count"),
        compute_headline_figure(volunteers, "Total confirmed volunteers", "confirmed"),
        compute_headline_figure(
            school_events, "Total school engagements", "school_count"
        ),
    ]
    return reduce(DataFrame.unionByName, figures)


def read_overrides(inbox: DataFrame) -> DataFrame:
    """Read the latest manual override (``hand_set``) per programme and title from the override files."""
    records = read_records(
        inbox.filter(col("file_path").endswith("/overrides.csv")), OVERRIDE_FIELDS
    )
    valid_records = records.dropna(subset=["title", "hand_set"])
    latest = get_latest_rows(
        valid_records,
        ["programme_id", "title"],
        ["modified_at", "file_id", "record_no"],
    )
    return latest.select("programme_id", "title", "hand_set")


def apply_overrides(computed: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the computed and manual figures with the ``value`` to publish. Overrides take precedence."""
    figures = align_measures([computed, overrides], ["programme_id", "title"], F.max)
    return figures.withColumn("value", coalesce("hand_set", "computed"))


def transpose_kpis(
    figures: DataFrame, titles: Sequence[str] = HEADLINE_TITLES
) -> DataFrame:
    """Pivot to one row per programme, with a column for each of ``titles``."""
    columns = {title.lower().replace(" ", "_"): title for title in titles}
    return figures.groupBy("programme_id").agg(
        *pivot_aggregates("title", "value", columns, F.max)
    )


def run_apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programme's computed figures alongside its manual overrides."""
    events = spark.read.schema(SCHEMAS["events_by_ward"]).parquet(
        f"{data_dir}/events_by_ward.parquet"
    )
    volunteers = spark.read.schema(SCHEMAS["volunteers_by_ward"]).parquet(
        f"{data_dir}/volunteers_by_ward.parquet"
    )
    school_events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    computed = compute_headline_figures(events, volunteers, school_events)
    inbox = read_inbox(spark, f"{data_dir}/source_files")
    return apply_overrides(computed, read_overrides(inbox))


def run_transpose_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the published headline figures to one wide row per programme."""
    return transpose_kpis(run_apply_overrides(spark, data_dir))
