"""Press coverage reports from the current and historic feeds: counts, headlines, a stored summary and estimates."""

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    percentile_approx,
    size,
    split,
    transform,
    try_divide,
    when,
)

from tallyhall.functions.dates import format_month, month_start, timestamp_ntz_literal
from tallyhall.functions.numbers import (
    exact_sum,
    finite_or_null,
    nan_to_null,
    row_total,
    total,
    truncate_to_int,
    truncated_sum,
)
from tallyhall.functions.text import (
    ascii_lower,
    empty_to_null,
    match_key,
    recode,
    normalise_whitespace,
    strip,
)
from tallyhall.operators.ranking import (
    get_latest_rows,
    get_top_rows,
    with_global_row_number,
)
from tallyhall.operators.reshape import (
    explode_tags,
    combine_scalar_aggregates,
    melt,
    pivot_aggregates,
)
from tallyhall.settings import MANUAL_FIGURES, MEDIA, ManualFigures, MediaSettings
from tallyhall.sinks.published import publish_csv, table_folder
from tallyhall.sinks.stored import PartitionedTable
from tallyhall.sources.tables import SCHEMAS
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    resolve_output_folder,
)

TIMELINE_COLUMNS = (
    "news_date",
    "feed",
    "article_id",
    "programme_id",
    "outlet",
    "news_headline",
    "uv",
    "audience_reach",
    "page_ref",
)

REFRESH_FROM = date(2023, 7, 1)
_UNDATED = "undated"
_ARTICLES = """
    article_id bigint, programme_id bigint, uv double, audience_reach double, loaded_at timestamp_ntz, month string"""
_SUMMARY = "programme_id bigint, month string, article_count bigint, audience_reach bigint, unique_views bigint"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

TRAIN_BEFORE = date(2023, 7, 1)
# Number of feature hashing buckets, which keeps the model size independent of the vocabulary size.
_FEATURE_SLOTS = 1 << 15


# --- Current and historic feeds ---


def union_feeds(current: DataFrame, historic: DataFrame) -> DataFrame:
    """Union both feeds, adding a ``feed`` source column and converting NaN to null. Also supports streaming input."""
    current = current.withColumn("feed", lit("current"))
    historic = historic.withColumn("feed", lit("historic"))
    combined = current.unionByName(historic, allowMissingColumns=True)
    return combined.withColumns(
        {name: nan_to_null(name) for name in ("uv", "audience_reach")}
    )


def filter_reporting_period(
    feeds: DataFrame, media: MediaSettings = MEDIA
) -> DataFrame:
    """Filter to the reporting period and recode ``medium``. Duplicates and superseded versions are kept."""
    in_period = col("news_date").between(
        timestamp_ntz_literal(media.start), timestamp_ntz_literal(media.end)
    )
    return feeds.filter(in_period).withColumn("medium", recode("medium", media.recodes))


def explode_region_tags(articles: DataFrame, media: MediaSettings = MEDIA) -> DataFrame:
    """Return one row per occurrence of a ``region`` tag, dropping all other tags."""
    tags = explode_tags(articles, "custom_tags", "region", untagged=media.untagged)
    return tags.filter(col("region").isin(*media.regions))


def get_latest_versions(current: DataFrame) -> DataFrame:
    """Deduplicate by ``article_id``, keeping the most recently loaded version."""
    return get_latest_rows(current, ["article_id"], ["loaded_at"])


def build_timeline(feeds: DataFrame) -> DataFrame:
    """Number all rows in date order, using the other columns as tie-breakers and sorting nulls last."""
    return with_global_row_number(
        feeds.select(*TIMELINE_COLUMNS),
        [asc_nulls_last(name) for name in TIMELINE_COLUMNS],
    )


def find_feed_overlap(feeds: DataFrame) -> DataFrame:
    """Find articles present in both feeds, ignoring case and whitespace differences in retyped headlines."""
    articles = (
        feeds.dropna(subset=["news_date", "outlet", "news_headline"])
        .groupBy(
            "programme_id",
            col("news_date").cast("date").alias("news_day"),
            "outlet",
            normalise_whitespace(ascii_lower("news_headline")).alias("headline_key"),
        )
        .agg(
            *pivot_aggregates(
                "feed",
                "feed",
                {"current_rows": "current", "historic_rows": "historic"},
                count,
            )
        )
    )
    # Use a single predicate: a separate filter on the key would be pushed down and compute the key twice.
    return articles.filter(
        least("current_rows", "historic_rows", length("headline_key")) > 0
    )


def run_media_union_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds into one numbered timeline."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    return build_timeline(union_feeds(current, historic))


def run_media_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that are double-counted in the headline figures because they appear in both feeds."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    return find_feed_overlap(union_feeds(current, historic))


def run_media_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current feed as CSV in date order, preserving special characters in text fields."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    export = current.select(
        "article_id",
        "news_date",
        *(
            empty_to_null(name).alias(name)
            for name in ("news_headline", "medium", "custom_tags")
        ),
        nan_to_null("audience_reach").alias("audience_reach"),
    )
    sort_keys = [asc_nulls_last("news_date"), "article_id"]
    return publish_csv(
        export.orderBy(*sort_keys), table_folder(spark, output_dir, "media_export")
    )


# --- Coverage by medium, region, month and outlet ---


class TotalsMismatchError(RuntimeError):
    """Raised when a table's totals do not reconcile after reshaping."""


def validate_totals(table: DataFrame, expected: Column, actual: Column) -> DataFrame:
    """Materialise and return ``table``, raising ``TotalsMismatchError`` if the two aggregates differ."""
    materialised, totals = materialise_with_aggregates(
        table, expected=expected, actual=actual
    )
    if totals["expected"] != totals["actual"]:
        raise TotalsMismatchError(
            f"Expected a total of {totals['expected']} but the table holds {totals['actual']}."
        )
    return materialised


def count_articles_by_medium(articles: DataFrame) -> DataFrame:
    """Count articles with a non-null headline per medium."""
    return (
        articles.filter(isnotnull("medium"))
        .groupBy("medium")
        .agg(count("news_headline").alias("article_count"))
    )


def count_monthly_tags(articles: DataFrame, media: MediaSettings = MEDIA) -> DataFrame:
    """Pivot tag counts to a row per month and a column per region. ``tag_count`` is used to validate ``total``."""
    regions = {region.lower(): region for region in media.regions}
    return (
        explode_region_tags(articles, media)
        .groupBy(month_start("news_date").alias("month"))
        .agg(
            *pivot_aggregates("region", "region", regions, count),
            count("*").alias("tag_count"),
        )
        .withColumns({"month": format_month("month"), "total": row_total(regions)})
    )


def media_headlines(
    articles: DataFrame,
    monthly: DataFrame,
    hand_set: ManualFigures = MANUAL_FIGURES,
    media: MediaSettings = MEDIA,
) -> DataFrame:
    """Return the media headline figures as title/value rows. "Reach" is the maximum reach of any single article."""
    metrics = combine_scalar_aggregates(
        articles.agg(
            count("news_headline").alias("articles"),
            truncate_to_int(F.max(finite_or_null("uv"))).alias("most_views"),
            truncate_to_int(F.max(finite_or_null("audience_reach"))).alias(
                "most_reach"
            ),
            truncated_sum("audience_reach").alias("reach"),
            truncated_sum("uv").alias("views"),
        ),
        monthly.agg(
            *(
                total(region.lower()).alias(f"tagged_{region}")
                for region in media.regions
            )
        ),
    )
    columns_by_title = {
        "Total media": "articles",
        "UV Max": "most_views",
        "Reach": "most_reach",
        **{f"Total media - {region}": f"tagged_{region}" for region in media.regions},
        "Total audience reach": "reach",
        "Total unique views": "views",
        "Total estimated circulation": col("reach") + col("views"),
        "Total editorial articles": lit(hand_set.editorial_articles),
    }
    return melt(metrics, [], columns_by_title)


def rank_top_outlets(articles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each programme's top outlets by reach, with their share of the programme's total reach."""
    outlets = materialise(
        articles.filter(isnotnull("outlet"))
        .groupBy("programme_id", "outlet")
        .agg(
            count("news_headline").alias("article_count"),
            truncated_sum("audience_reach").alias("reach"),
        )
    )
    top_outlets = get_top_rows(
        outlets,
        ["programme_id"],
        [desc("reach"), desc("article_count"), col("outlet")],
        top_n,
    )
    totals = outlets.groupBy("programme_id").agg(
        exact_sum(col("reach").cast("double")).alias("overall")
    )
    shares = top_outlets.join(totals, "programme_id").withColumn(
        "reach_share", try_divide("reach", "overall")
    )
    return shares.select(
        "programme_id", "rank", "outlet", "article_count", "reach", "reach_share"
    )


def run_media_by_medium(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    media: MediaSettings = MEDIA,
) -> DataFrame:
    """Publish article counts per medium, largest first."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    report = count_articles_by_medium(
        filter_reporting_period(union_feeds(current, historic), media)
    )
    path = table_folder(spark, output_dir, "media_by_medium")
    return publish_csv(report.orderBy(desc("article_count"), "medium"), path)


def run_media_monthly_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    media: MediaSettings = MEDIA,
) -> DataFrame:
    """Publish monthly region tag counts after validating that the pivoted totals match the tag count."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    monthly = count_monthly_tags(
        filter_reporting_period(union_feeds(current, historic), media), media
    )
    report = validate_totals(
        monthly, expected=total("tag_count"), actual=total("total")
    ).drop("tag_count")
    return publish_csv(
        report.orderBy("month"), table_folder(spark, output_dir, "media_monthly_tags")
    )


def run_media_headlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hand_set: ManualFigures = MANUAL_FIGURES,
    media: MediaSettings = MEDIA,
    monthly: DataFrame | None = None,
) -> DataFrame:
    """Publish the media headline figures. Pass the ``monthly`` tag counts if they are already computed."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    articles = filter_reporting_period(union_feeds(current, historic), media)
    monthly = count_monthly_tags(articles, media) if monthly is None else monthly
    report = media_headlines(articles, monthly, hand_set, media)
    return publish_csv(report, table_folder(spark, output_dir, "media_headlines"))


def run_media_top_outlets(
    spark: SparkSession, data_dir: str, media: MediaSettings = MEDIA
) -> DataFrame:
    """Rank each programme's top five outlets by reach."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    return rank_top_outlets(
        filter_reporting_period(union_feeds(current, historic), media)
    )


# --- Incremental monthly summary with late-arriving articles ---


def build_monthly_summary(articles: DataFrame) -> DataFrame:
    """Aggregate article count, reach and views per programme and month."""
    return articles.groupBy("programme_id", "month").agg(
        count("*").alias("article_count"),
        truncated_sum("audience_reach").alias("audience_reach"),
        truncated_sum("uv").alias("unique_views"),
    )


class MonthlyCoverage:
    """A summary table partitioned by month, built from a narrow table of the latest article versions.

    The articles table lets a refresh find the partition that a corrected article previously belonged to.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.articles = PartitionedTable(spark, f"{path}/articles", _ARTICLES, "month")
        self.summary = PartitionedTable(spark, f"{path}/summary", _SUMMARY, "month")

    def refresh(self, batch: DataFrame) -> None:
        """Upsert a batch from the current feed, rewriting only the affected month partitions. Idempotent."""
        self._merge_articles(batch)
        self._summarise_changed_months()

    def read(self) -> DataFrame:
        return self.summary.read()

    def _merge_articles(self, batch: DataFrame) -> None:
        incoming = get_latest_versions(batch).withColumn(
            "month", coalesce(format_month("news_date"), lit(_UNDATED))
        )
        existing = self.articles.read().select("article_id", "loaded_at", "month")
        existing = existing.withColumnsRenamed(
            {"loaded_at": "held_at", "month": "old_month"}
        )
        upserts, months = materialise_with_aggregates(
            incoming.join(existing, "article_id", "left")
            .filter(isnull("held_at") | (col("loaded_at") > col("held_at")))
            .select(*self.articles.schema.names, "old_month"),
            entered=collect_set("month"),
            left=collect_set("old_month"),
        )
        affected_months = {*months["entered"], *months["left"]}
        unchanged = self.articles.read(affected_months).join(
            upserts, "article_id", "left_anti"
        )
        self.articles.replace(
            affected_months, unchanged.unionByName(upserts.drop("old_month"))
        )

    def _summarise_changed_months(self) -> None:
        """Rebuild stale partitions. Reusing the articles version allows recovery from a failure between the writes."""
        articles_version, article_months = self.articles.current()
        summary_version, summary_months = self.summary.current()
        changed_months = {
            month
            for month, version in article_months.items()
            if version > summary_version
        }
        stale_months = (
            changed_months | (summary_months.keys() - article_months.keys())
        ) - {_UNDATED}
        self.summary.replace(
            stale_months,
            build_monthly_summary(self.articles.read(stale_months)),
            articles_version,
        )


def run_media_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_from: date = REFRESH_FROM,
) -> DataFrame:
    """Build the monthly summary from rows loaded before ``refresh_from``, then refresh it with the rest."""
    feed = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    coverage = MonthlyCoverage(
        spark, f"{resolve_output_folder(spark, output_dir)}/monthly_coverage"
    )
    before_cutoff = col("loaded_at") < timestamp_ntz_literal(refresh_from)
    coverage.refresh(feed.filter(before_cutoff))
    coverage.refresh(feed.filter(~before_cutoff))
    return coverage.read()


# --- Approximate aggregates using fixed-size, mergeable sketches ---


def estimate_reach_quantiles(
    articles: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate reach quantiles per medium and month. Each is an observed value within ``rank_error`` of its rank."""
    return (
        articles.dropna(subset=["medium", "audience_reach"])
        .groupBy("medium", month_start("news_date").alias("month"))
        .agg(
            count("*").alias("value_count"),
            F.max("audience_reach").alias("max_reach"),
            percentile_approx(
                "audience_reach", list(QUANTILES.values()), math.ceil(1 / rank_error)
            ).alias("found"),
        )
        .withColumns(
            {"month": format_month("month")}
            | {name: col("found")[i] for i, name in enumerate(QUANTILES)}
        )
        .drop("found")
    )


def find_frequent_tags(
    feeds: DataFrame, min_share: float = 0.005, media: MediaSettings = MEDIA
) -> DataFrame:
    """Return every tag with at least ``min_share`` of all tag occurrences, and none below ``0.8 * min_share``.

    A frequent-items sketch tracking n tags has an error below 3/n of all occurrences. The sketch is sized for an
    error of ``min_share / 20``, and the threshold is ``min_share`` minus twice that error.
    """
    max_error = min_share / 20
    threshold = min_share - 2 * max_error
    top_tags = call_function(
        "approx_top_k",
        col("tag"),
        lit(math.ceil(2 / threshold)),
        lit(math.ceil(3 / max_error)),
    )
    return (
        explode_tags(feeds, "custom_tags", "tag")
        .filter(col("tag") != "")
        .agg(top_tags.alias("leaders"), count("*").alias("uses"))
        .select("uses", inline("leaders").alias("tag", "tag_count"))
        .filter(col("tag_count") >= threshold * col("uses"))
        .select("tag", "tag_count", col("tag").isin(*media.regions).alias("is_region"))
    )


def run_approx_reach_quantiles(
    spark: SparkSession, data_dir: str, media: MediaSettings = MEDIA
) -> DataFrame:
    """Estimate median and upper reach quantiles, which are more representative than the maximum."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    return estimate_reach_quantiles(
        filter_reporting_period(union_feeds(current, historic), media)
    )


def run_approx_frequent_tags(
    spark: SparkSession, data_dir: str, media: MediaSettings = MEDIA
) -> DataFrame:
    """Find the most frequent tags and flag whether the region report includes each one."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    historic = spark.read.schema(SCHEMAS["media_historic"]).parquet(
        f"{data_dir}/media_historic.parquet"
    )
    return find_frequent_tags(union_feeds(current, historic), media=media)


# --- Region tag classification ---


def _article_features(media: MediaSettings) -> Column:
    """Build feature tokens from an article's outlet, medium, log-bucketed audience size and headline words."""
    attributes = {
        "outlet": col("outlet"),
        "medium": recode("medium", media.recodes),
        "views": floor(log2(finite_or_null("uv"))),
        "reach": floor(log2(finite_or_null("audience_reach"))),
    }
    attribute_tokens = [
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in attributes.items()
    ]
    word_tokens = split(match_key(concat_ws(" ", "outlet", "news_headline")), " ")
    return concat(array_compact(array(*attribute_tokens)), word_tokens)


def _region_label(media: MediaSettings) -> Column:
    """Return the article's region if it is tagged with exactly one, otherwise null."""
    regions = [region for region in media.regions if region != media.untagged]
    region_tags = array_intersect(
        lit(regions), transform(split("custom_tags", ";"), strip)
    )
    return when(size(region_tags) == 1, get(region_tags, 0))


def _classify(
    training_data: DataFrame, scoring_data: DataFrame, regions: list[str]
) -> DataFrame:
    region_names = lit(regions)
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_FEATURE_SLOTS, binary=True
    )
    labelled = training_data.withColumn(
        "label", array_position(region_names, col("known_region")) - 1
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.1)]).fit(labelled)
    return model.transform(scoring_data).withColumns(
        {
            "predicted_region": get(region_names, col("prediction").cast("int")),
            "confidence": array_max(vector_to_array("probability")),
        }
    )


def predict_regions(
    current: DataFrame, train_before: date = TRAIN_BEFORE, media: MediaSettings = MEDIA
) -> DataFrame:
    """Train on articles dated before ``train_before`` with exactly one region tag, and predict regions for the rest.

    Uses naive Bayes, which is fitted in one distributed aggregation rather than iteratively.
    Predictions are null if the training set is empty.
    """
    is_training = isnotnull("known_region") & (
        col("news_date") < timestamp_ntz_literal(train_before)
    )
    articles, aggregates = materialise_with_aggregates(
        get_latest_versions(current)
        .select(
            "article_id",
            "news_date",
            _region_label(media).alias("known_region"),
            _article_features(media).alias("clues"),
        )
        .withColumn("trains", coalesce(is_training, lit(False))),
        regions=collect_set(when(col("trains"), col("known_region"))),
    )
    scoring_data = articles.filter(~col("trains"))
    if aggregates["regions"]:
        scoring_data = _classify(
            articles.filter(col("trains")), scoring_data, sorted(aggregates["regions"])
        )
    else:
        scoring_data = scoring_data.withColumn(
            "predicted_region", lit(None).cast("string")
        )
        scoring_data = scoring_data.withColumn("confidence", lit(None).cast("double"))
    return scoring_data.select(
        "article_id", "known_region", "predicted_region", "confidence"
    )


def run_media_region_classifier(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    media: MediaSettings = MEDIA,
) -> DataFrame:
    """Predict a region for untagged and newer articles."""
    current = spark.read.schema(SCHEMAS["media_current"]).parquet(
        f"{data_dir}/media_current.parquet"
    )
    return predict_regions(current, train_before, media)
