"""School reports from the manually maintained activity log: engagement, matching, reach, validation and imputation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    percentile_approx,
    posexplode_outer,
    rint,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyhall.functions import once
from tallyhall.functions.dates import format_month, month_start, week_ending
from tallyhall.functions.numbers import (
    exact_sum,
    finite_or_null,
    percent_int,
    format_percent,
    total,
    truncate_to_int,
    truncated_sum,
)
from tallyhall.functions.text import decode_list, is_unparsed_list, match_key
from tallyhall.operators.components import connected_components
from tallyhall.operators.name_matching import build_official_ward_names
from tallyhall.operators.ranking import get_top_rows
from tallyhall.operators.reshape import (
    align_measures,
    explode_items,
    combine_scalar_aggregates,
    resample_weekly,
    running_total,
    with_running_totals,
)
from tallyhall.operators.similarity_join import find_best_matches
from tallyhall.settings import (
    AS_OF,
    MANUAL_FIGURES,
    LOG_WARDS,
    ManualFigures,
    LogWardSettings,
)
from tallyhall.sinks.published import (
    Publication,
    publish_csv,
    publish_parquet,
    table_folder,
)
from tallyhall.sources.tables import SCHEMAS
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    resolve_output_folder,
)

_WARD_COLUMNS = {"code": "ward_code", "name": "ward_name"}

LAPSED_BEFORE = date(2023, 9, 1)
# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and are nearly exact.
_SKETCH_LG_K = 14

TRAIN_BEFORE = date(2023, 10, 1)
# Activities with fewer training examples than this fall back to the overall rate.
_MIN_TRAINING_EXAMPLES = 3


# --- Engagement by week, school and ward ---


def engagement_measures() -> dict[str, Column]:
    """Return the engagement aggregate expressions. Fractional pupil counts are summed before truncation."""
    return {
        "entries": count("*"),
        "pupil_engagements": truncated_sum("pupil_count"),
        "school_engagements": total("school_count"),
    }


def build_weekly_series(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate entries and engagements by week ending Friday, filling gaps and adding running totals."""
    weekly = resample_weekly(events, "event_date", engagement_measures(), by)
    return with_running_totals(
        weekly, ["pupil_engagements", "school_engagements"], "week_ending", by
    )


def weekly_engagement(events: DataFrame) -> DataFrame:
    """Build the weekly engagement report across all programmes."""
    return build_weekly_series(events).drop("entries")


def count_school_mentions(events: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each raw ``school_name`` in the log."""
    return (
        explode_items(events, "school_list", "school_name")
        .groupBy("school_name")
        .agg(count("*").alias("mentions"))
    )


def count_engagements_by_school(events: DataFrame, schools: DataFrame) -> DataFrame:
    """Count engagements per listed school, adding its ward when the name has an exact match in the register."""
    return (
        count_school_mentions(events)
        .join(schools, "school_name", "left")
        .select(
            "school_name",
            col("mentions").alias("count_of_engagements"),
            "ward_name",
            "ward_code",
        )
    )


def aggregate_ward_spellings(events: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Aggregate ``mentions`` and ``pupils`` by ward spelling. Each listed ward gets the entry's full pupil count."""
    return (
        explode_items(events, "ward_list", "raw_ward")
        .groupBy("raw_ward", *by)
        .agg(count("*").alias("mentions"), exact_sum("pupil_count").alias("pupils"))
        .withColumn("key", match_key("raw_ward"))
    )


def aggregate_pupils_by_ward(
    events: DataFrame, wards: DataFrame, log_wards: LogWardSettings = LOG_WARDS
) -> DataFrame:
    """Sum mentions and pupils by best-matching official ward. Any match is accepted unless ``min_score`` is set."""
    matched = build_official_ward_names(wards, log_wards.scorer).nearest(
        aggregate_ward_spellings(events)
    )
    if log_wards.min_score > 0:
        matched = matched.filter(col("score") >= log_wards.min_score)
    return matched.groupBy(
        col("code").alias("ward_code"), col("name").alias("ward")
    ).agg(
        F.sum("mentions").alias("mentions"),
        truncated_sum("pupils").alias("pupil_engagements"),
    )


def area_coverage(
    by_school: DataFrame, ward_pupils: DataFrame, schools: DataFrame, wards: DataFrame
) -> DataFrame:
    """Combine the results of ``count_engagements_by_school`` and ``aggregate_pupils_by_ward`` into per-ward totals.

    Every official ward has a row. Each alternative ward spelling in the register gets a row with only a school count.
    """
    engaged = by_school.groupBy("ward_code").agg(
        count("*").alias("schools_engaged"),
        F.sum("count_of_engagements").alias("total_engagements"),
    )
    official_wards = wards.select(
        col("wd21cd").alias("ward_code"), col("wd21nm").alias("ward")
    )
    registered = schools.select(
        "ward_code", col("ward_name").alias("ward"), lit(1).alias("count_of_schools")
    )
    measure_dfs = [
        official_wards.join(engaged, "ward_code", "left"),
        registered.dropna(),
        ward_pupils.drop("mentions"),
    ]
    coverage = align_measures(measure_dfs, ["ward_code", "ward"])
    return coverage.withColumn(
        "percent_engaged", percent_int("schools_engaged", "count_of_schools")
    )


def engagement_headlines(
    events: DataFrame,
    schools: DataFrame,
    by_school: DataFrame,
    ward_pupils: DataFrame,
    manual_figures: ManualFigures = MANUAL_FIGURES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return one row of headline figures, including the totals not assigned to any ward."""
    aggregates = combine_scalar_aggregates(
        events.agg(
            exact_sum("pupil_count").alias("pupils"),
            F.min("event_date").alias("earliest_date"),
        ),
        schools.agg(
            count("*").alias("schools_total"),
            count_if(isnull("ward_name")).alias("schools_without_ward"),
        ),
        by_school.filter(isnull("ward_code")).agg(
            total("count_of_engagements").alias("engagements_without_ward")
        ),
        ward_pupils.agg(total("pupil_engagements").alias("pupils_placed")),
    )
    return aggregates.select(
        lit(as_of.isoformat()).cast("date").alias("build_date"),
        "earliest_date",
        truncate_to_int(col("pupils") - col("pupils_placed")).alias(
            "pupils_without_ward"
        ),
        "engagements_without_ward",
        format_percent(lit(manual_figures.unique_schools), "schools_total").alias(
            "percent_engaged"
        ),
        "schools_total",
        "schools_without_ward",
        truncate_to_int("pupils").alias("pupil_engagements"),
        lit(manual_figures.school_engagements)
        .cast("bigint")
        .alias("school_engagements"),
        lit(manual_figures.unique_schools).cast("bigint").alias("unique_schools"),
    )


def run_weekly_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish pupil and school engagements per week, in week order."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    report = weekly_engagement(events)
    return publish_csv(
        report.orderBy("week_ending"),
        table_folder(spark, output_dir, "weekly_engagement"),
    )


def run_resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly series for each programme."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    return build_weekly_series(events, by=["programme_id"])


def run_entity_engagement_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish engagement counts per school, in descending order."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    report = count_engagements_by_school(events, schools)
    path = table_folder(spark, output_dir, "entity_engagement_counts")
    return publish_csv(
        report.orderBy(desc("count_of_engagements"), "school_name"), path
    )


def run_area_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_wards: LogWardSettings = LOG_WARDS,
    by_school: DataFrame | None = None,
) -> DataFrame:
    """Publish schools, engagements and pupils per ward. Pass ``by_school`` if it is already computed."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    by_school = (
        count_engagements_by_school(events, schools) if by_school is None else by_school
    )
    report = area_coverage(
        by_school, aggregate_pupils_by_ward(events, wards, log_wards), schools, wards
    )
    return publish_csv(
        report.orderBy("ward_code", "ward"),
        table_folder(spark, output_dir, "area_coverage"),
    )


def run_engagement_headlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manual_figures: ManualFigures = MANUAL_FIGURES,
    as_of: date = AS_OF,
    log_wards: LogWardSettings = LOG_WARDS,
    by_school: DataFrame | None = None,
    ward_pupils: DataFrame | None = None,
) -> DataFrame:
    """Publish the school headline figures. Pass ``by_school`` and ``ward_pupils`` if they are already computed."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    by_school = (
        count_engagements_by_school(events, schools) if by_school is None else by_school
    )
    ward_pupils = (
        aggregate_pupils_by_ward(events, wards, log_wards)
        if ward_pupils is None
        else ward_pupils
    )
    report = engagement_headlines(
        events, schools, by_school, ward_pupils, manual_figures, as_of
    )
    return publish_csv(report, table_folder(spark, output_dir, "engagement_headlines"))


# --- Matching free-text names to official names ---


def decode_list_columns(events: DataFrame) -> DataFrame:
    """Parse each entry's school and ward lists into arrays, flagging values that are not valid lists."""
    return events.select(
        "entry_id",
        decode_list("school_list").alias("school_items"),
        decode_list("ward_list").alias("ward_items"),
        is_unparsed_list("school_list").alias("school_unparsed"),
        is_unparsed_list("ward_list").alias("ward_unparsed"),
    )


def canonicalize_wards(
    events: DataFrame, wards: DataFrame, min_score: float = 0
) -> DataFrame:
    """Match each listed ward to the closest official name. An entry without wards keeps one row, at position 0."""
    items = events.select(
        "entry_id",
        posexplode_outer(decode_list("ward_list")).alias("position", "raw_ward"),
    )
    items = items.withColumn("position", coalesce(col("position") + 1, lit(0)))
    return (
        build_official_ward_names(wards)
        .canonicalize(items, "raw_ward", min_score=min_score)
        .withColumnsRenamed(_WARD_COLUMNS)
    )


def match_wards_weighted(events: DataFrame, wards: DataFrame) -> DataFrame:
    """Match each distinct ward spelling to the official name with the highest weighted score."""
    spellings = (
        explode_items(events, "ward_list", "raw_ward").select("raw_ward").distinct()
    )
    matches = build_official_ward_names(wards, "weighted").canonicalize(
        spellings, "raw_ward"
    )
    return matches.withColumnsRenamed(_WARD_COLUMNS)


def fuzzy_match_schools(
    events: DataFrame, schools: DataFrame, min_score: float = 90
) -> DataFrame:
    """Match each unregistered school name to the most similar registered school, if any reaches ``min_score``.

    The similarity join is exact even when both sides are large. Ties go to the school name that sorts first.
    """
    unmatched = materialise(
        count_school_mentions(events)
        .join(schools, "school_name", "left_anti")
        .select(
            col("school_name").alias("raw_name"),
            "mentions",
            match_key("school_name").alias("probe"),
        )
    )
    candidates = schools.select(
        "school_name", "ward_code", match_key("school_name").alias("target")
    )
    # IDs increase in name order, so the lowest ``place`` identifies the name that sorts first.
    ordered = (
        get_top_rows(candidates, ["target"], [col("school_name")], 1)
        .drop("rank")
        .orderBy("school_name")
    )
    candidates = materialise(ordered.withColumn("place", monotonically_increasing_id()))
    pairs = find_best_matches(
        unmatched.select("probe").distinct(),
        candidates.select("target", "place"),
        min_score,
    )
    matches = pairs.join(candidates, "target")
    return unmatched.join(matches, "probe", "left").select(
        "raw_name", "mentions", "school_name", "ward_code", "score"
    )


def run_decode_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's string-encoded lists into arrays."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    return decode_list_columns(events)


def run_fuzzy_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the log's free-text ward names with official names and codes."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    return canonicalize_wards(events, wards)


def run_fuzzy_canonicalize_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the log's ward spellings using the weighted scorer, which tolerates reordered and partial words."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    wards = spark.read.schema(SCHEMAS["wards"]).parquet(f"{data_dir}/wards.parquet")
    return match_wards_weighted(events, wards)


def run_fuzzy_school_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelt school names in the log against the register."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    return fuzzy_match_schools(events, schools)


# --- School reach and networks ---


def unengaged_schools(
    events: DataFrame, schools: DataFrame, lapsed_before: date = LAPSED_BEFORE
) -> DataFrame:
    """Return the outreach list: registered schools with no entry on or after ``lapsed_before``."""
    school_activity = (
        events.select(
            explode(array_distinct(decode_list("school_list"))).alias("school_name"),
            "event_date",
        )
        .groupBy("school_name")
        .agg(count("*").alias("entries"), F.max("event_date").alias("last_engaged"))
    )
    return (
        schools.join(school_activity, "school_name", "left")
        .filter(
            isnull("last_engaged") | (col("last_engaged") < lapsed_before.isoformat())
        )
        .select(
            "school_name",
            "ward_code",
            when(isnull("entries"), "never").otherwise("lapsed").alias("status"),
            coalesce("entries", lit(0)).alias("entries"),
            "last_engaged",
        )
    )


def unique_schools_by_week(events: DataFrame, schools: DataFrame) -> DataFrame:
    """Count active, new and cumulative distinct registered schools per programme and week.

    A school is new in its first week only, so the running distinct count is a running sum of new schools.
    """
    weeks_by_school = (
        explode_items(
            events.filter(isnotnull("event_date")), "school_list", "school_name"
        )
        .groupBy("programme_id", "school_name")
        .agg(sort_array(collect_set(week_ending("event_date"))).alias("weeks"))
        .join(schools, "school_name", "left_semi")
    )
    return (
        weeks_by_school.select(
            "programme_id",
            posexplode_outer("weeks").alias("earlier_weeks", "week_ending"),
        )
        .groupBy("programme_id", "week_ending")
        .agg(
            count("*").alias("active_schools"),
            count_if(col("earlier_weeks") == 0).alias("new_schools"),
        )
        .withColumn(
            "unique_schools",
            running_total("new_schools", "week_ending", ["programme_id"]),
        )
    )


def monthly_school_sketches(events: DataFrame) -> DataFrame:
    """Count school mentions and build a mergeable HyperLogLog sketch of distinct schools per programme and month."""
    return (
        explode_items(
            events.filter(isnotnull("event_date")), "school_list", "school_name"
        ).groupBy("programme_id", month_start("event_date").alias("month"))
        # Hash the names first because the sketch would ignore empty strings.
        .agg(
            count("*").alias("mentions"),
            hll_sketch_agg(xxhash64("school_name"), _SKETCH_LG_K).alias("sketch"),
        )
    )


def estimate_unique_schools(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into mentions and approximate distinct school counts by month, year and "all" time."""
    periods = array(format_month("month"), date_format("month", "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("programme_id", "period")
        .agg(
            F.sum("mentions").alias("mentions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_schools"),
        )
    )


def school_networks(events: DataFrame, schools: DataFrame) -> DataFrame:
    """Group the registered schools in the log into networks: connected components linked by shared activities.

    Each entry adds edges from its schools to just one of them, which gives the same components as linking every pair.
    """
    edges = materialise(
        explode_items(events, "school_list", "school_name")
        .join(schools, "school_name")
        .select(
            "school_name",
            "ward_code",
            F.min("school_name").over(Window.partitionBy("entry_id")).alias("partner"),
        )
        .distinct()
    )
    components = connected_components(
        edges.select("school_name", "partner")
    ).withColumnRenamed("node", "school_name")
    members = materialise(
        edges.select("school_name", "ward_code")
        .distinct()
        .join(components, "school_name", "left")
        .withColumn("component", coalesce("component", "school_name"))
    )
    networks = members.groupBy("component").agg(
        F.min("school_name").alias("network"),
        count("*").alias("network_size"),
        count_distinct("ward_code").alias("network_wards"),
    )
    return members.join(networks, "component").select(
        "school_name", "network", "network_size", "network_wards"
    )


def run_unengaged_schools(
    spark: SparkSession, data_dir: str, lapsed_before: date = LAPSED_BEFORE
) -> DataFrame:
    """List registered schools that were never engaged or have lapsed."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    return unengaged_schools(events, schools, lapsed_before)


def run_unique_schools_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct schools per programme and week."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    return unique_schools_by_week(events, schools)


def run_approx_unique_schools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly school sketches and merge them to estimate distinct schools over longer periods."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    sketches = monthly_school_sketches(events)
    path = table_folder(spark, output_dir, "monthly_school_sketches")
    return estimate_unique_schools(publish_parquet(sketches, path))


def run_school_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of schools connected by shared activities."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    return school_networks(events, schools)


# --- Entry validation ---


def with_validation_errors(events: DataFrame, schools: DataFrame) -> DataFrame:
    """Add a ``problems`` array of failed validation checks, which is empty for valid entries."""
    dedup_columns = [
        name for name in events.columns if name not in ("entry_id", "logged_at")
    ]
    deduplicated = events.groupBy(*dedup_columns).agg(
        F.min("entry_id").alias("entry_id")
    )
    unmatched = explode_items(events, "school_list", "school_name").join(
        schools, "school_name", "left_anti"
    )
    pupil_count = finite_or_null("pupil_count")
    list_size = coalesce(array_size(array_compact(decode_list("school_list"))), lit(0))
    checks = {
        "no_date": isnull("event_date"),
        "bad_pupil_count": pupil_count.isNull()
        | (pupil_count < 0)
        | (pupil_count != rint(pupil_count)),
        "unparsed_list": is_unparsed_list("school_list")
        | is_unparsed_list("ward_list"),
        "count_mismatch": col("school_count") != list_size,
        "unknown_school": col("has_stranger"),
        "repeated_entry": isnull("is_original"),
    }
    errors = array_compact(
        array(*(when(failed, error_code) for error_code, failed in checks.items()))
    )
    return (
        events.join(
            deduplicated.select("entry_id", lit(True).alias("is_original")),
            "entry_id",
            "left",
        )
        .join(
            unmatched.select("entry_id")
            .distinct()
            .withColumn("has_stranger", lit(True)),
            "entry_id",
            "left",
        )
        .select(*events.columns, once(errors).alias("problems"))
    )


def run_school_event_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log into quarantine and accepted tables, and return one row per validation error."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    schools = spark.read.schema(SCHEMAS["schools"]).parquet(
        f"{data_dir}/schools.parquet"
    )
    output = resolve_output_folder(spark, output_dir)
    invalid_df = with_validation_errors(events, schools).filter(size("problems") > 0)
    with Publication(spark, output) as publication:
        staging_path = publication.draft("quarantine/school_events")
        invalid_df.write.parquet(staging_path)
        valid_df = events.join(
            spark.read.schema(invalid_df.schema).parquet(staging_path),
            "entry_id",
            "left_anti",
        )
        valid_df.write.parquet(publication.draft("accepted/school_events"))
    quarantine_df = spark.read.schema(invalid_df.schema).parquet(
        f"{output}/quarantine/school_events"
    )
    return quarantine_df.select(
        "entry_id", explode("problems").alias("problem"), "programme_id"
    )


# --- Pupil count imputation ---


def impute_pupil_counts(
    events: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on known pupil counts before ``train_before`` and predict all other entries, retaining any known count.

    The model is the median number of pupils per school for each activity type. Medians minimise absolute error,
    are robust to mistyped counts, and can be estimated in one pass using mergeable summaries.
    """
    # Prefer the list size to the manually entered school count, unless the list is truncated or empty.
    list_size = when(
        ~is_unparsed_list("school_list"),
        array_size(array_compact(decode_list("school_list"))),
    )
    entries = events.select(
        "entry_id",
        "event_date",
        coalesce("activity", lit("")).alias("activity"),
        greatest(coalesce(nullif(list_size, lit(0)), "school_count"), lit(1)).alias(
            "schools"
        ),
        when(col("pupil_count") >= 0, finite_or_null("pupil_count")).alias(
            "known_count"
        ),
    )
    is_train = coalesce(
        isnotnull("known_count") & (col("event_date") < train_before.isoformat()),
        lit(False),
    )
    median_rate = percentile_approx(col("known_count") / col("schools"), 0.5)
    rates, aggregates = materialise_with_aggregates(
        entries.filter(is_train)
        .rollup("activity")
        .agg(median_rate.alias("rate"), count("*").alias("seen")),
        overall=F.max(when(isnull("activity"), col("rate"))),
    )
    rate = coalesce("rate", lit(aggregates["overall"]))
    return (
        entries.filter(~is_train)
        .join(rates.filter(col("seen") >= _MIN_TRAINING_EXAMPLES), "activity", "left")
        .select(
            "entry_id", "known_count", (rate * col("schools")).alias("predicted_count")
        )
    )


def run_pupil_count_imputation(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Estimate pupil counts for entries with no valid count, no date, or a date on or after ``train_before``."""
    events = spark.read.schema(SCHEMAS["school_events"]).parquet(
        f"{data_dir}/school_events.parquet"
    )
    return impute_pupil_counts(events, train_before)
