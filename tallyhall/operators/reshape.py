"""Pivoting and unpivoting, aligning tables on shared keys, and resampling time series.

A series is aggregated to one row per calendar period before any window is applied. A window therefore holds at most
53 rows per year, regardless of the number of input rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    months_between,
    pmod,
    sequence,
    split,
    struct,
    to_json,
    when,
)

from tallyhall.functions import ColumnOrName, as_column
from tallyhall.functions.dates import week_ending
from tallyhall.functions.numbers import total
from tallyhall.functions.text import decode_list, strip
from tallyhall.workspace import materialise_with_aggregates, get_parallelism

_BROADCAST_BYTES = 1 << 20
_TILES_PER_TASK = 4


# --- Long and wide formats ---


def align_measures(
    dfs: Iterable[DataFrame],
    keys: Sequence[str],
    agg_func: Callable[[str], Column] = total,
) -> DataFrame:
    """Aggregate several tables' measures by ``keys`` in one shuffle, equivalent to a full outer join of aggregates."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name in union_df.columns if name not in keys)
    )


def combine_scalar_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates from different tables into one row, without a join."""
    return align_measures(aggregates, [], F.max)


def pivot_aggregates(
    pivot_col: str,
    value: ColumnOrName,
    labels_by_column: Mapping[str, str],
    agg_func: Callable[[Column], Column],
) -> list[Column]:
    """Build conditional aggregates that pivot labels into columns, given a mapping of column name to label.

    Unlike ``GroupedData.pivot``, these need only one shuffle, can be combined with other aggregates, and never use
    a free-text label as a column name.
    """
    return [
        agg_func(when(col(pivot_col) == label, as_column(value))).alias(name)
        for name, label in labels_by_column.items()
    ]


def melt(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnOrName],
    var_name: str = "title",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot each wide row into one row per label in ``values``."""
    structs = [
        struct(lit(label).alias(var_name), as_column(column).alias(value_name))
        for label, column in values.items()
    ]
    return df.select(*keys, inline(array(*structs)))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that expands each input row into the given rows of named expressions."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def build_report_grid(
    subjects: DataFrame, requests: DataFrame, bucket_size: int = 1000
) -> DataFrame:
    """Cross join ``subjects`` with ``requests``, so a report includes combinations that have no data.

    Requests are broadcast if they fit within ``bucket_size`` rows and 1 MiB. Otherwise, both sides are hashed into
    buckets of about that many rows (``lane`` for subjects, ``block`` for requests), and tasks expand one bucket pair,
    or tile, at a time. No task has to hold all subjects, regardless of what Spark would broadcast automatically.
    """

    def replicate(df: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
        return df.withColumn(
            bucket_col, explode(sequence(lit(0), lit(num_buckets - 1)))
        )

    def group_into_buckets(df: DataFrame, bucket_col: str) -> tuple[DataFrame, int]:
        (df, stats), row = materialise_with_aggregates(df, rows=count("*")), struct(
            *df.columns
        )
        num_buckets = stats["rows"] // bucket_size + 1
        grouped = df.groupBy(
            pmod(F.hash(to_json(row)), lit(num_buckets)).alias(bucket_col)
        )
        return grouped.agg(collect_list(row).alias(f"{bucket_col}_rows")), num_buckets

    spark = subjects.sparkSession
    head = requests.withColumn("block", lit(0)).limit(bucket_size + 1)
    head_table = head.toArrow()
    if len(head_table) <= bucket_size and head_table.nbytes <= _BROADCAST_BYTES:
        broadcast_requests = broadcast(spark.createDataFrame(head_table, head.schema))
        return (
            replicate(subjects, "block", 1)
            .join(broadcast_requests, "block")
            .drop("block")
        )
    (subject_buckets, num_subject_buckets), (request_buckets, num_request_buckets) = (
        group_into_buckets(subjects, "lane"),
        group_into_buckets(requests, "block"),
    )
    join_keys = ["lane", "block"]
    num_tasks = max(
        num_subject_buckets * num_request_buckets // _TILES_PER_TASK,
        get_parallelism(spark),
    )
    subject_buckets = replicate(
        subject_buckets, "block", num_request_buckets
    ).repartition(num_tasks, *join_keys)
    request_buckets = replicate(
        request_buckets, "lane", num_subject_buckets
    ).repartition(num_tasks, *join_keys)
    tiles = subject_buckets.join(
        request_buckets.hint("shuffle_hash"), join_keys
    ).select(inline("lane_rows"), "block_rows")
    return tiles.select(*subjects.columns, inline("block_rows"))


def explode_items(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Explode a string-encoded list into one row per non-null item, keeping duplicates."""
    return df.withColumn(output_col, explode(decode_list(input_col))).filter(
        col(output_col).isNotNull()
    )


def explode_tags(
    df: DataFrame,
    input_col: str,
    output_col: str,
    separator: str = ";",
    untagged: str | None = None,
) -> DataFrame:
    """Explode a delimited string into one row per trimmed tag, keeping empty tags. Nulls default to ``untagged``."""
    tags = split(coalesce(col(input_col), lit(untagged)), f"\\{separator}")
    return df.withColumn(output_col, explode(tags)).withColumn(
        output_col, strip(output_col)
    )


# --- Empty columns and rows ---


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix`` (case-sensitive), in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def profile_column_usage(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """For each group, list the ``columns`` with any non-null value as ``filled``, and count all-null and other rows."""
    all_null = least(lit(True), *(col(name).isNull() for name in columns))
    return df.groupBy(*by).agg(
        array_compact(array(*(when(count(name) > 0, name) for name in columns))).alias(
            "filled"
        ),
        count_if(all_null).alias("blank_rows"),
        count_if(~all_null).alias("kept_rows"),
    )


def drop_empty(df: DataFrame) -> DataFrame:
    """Remove the columns that are null in every row and the rows that are null in every column."""
    populated_cols = profile_column_usage(df, df.columns).first()["filled"]
    return df.dropna(how="all").select(*populated_cols)


# --- Time series ---


def running_total(
    value: ColumnOrName, order_col: str, by: Sequence[str] = ()
) -> Column:
    """Return the cumulative sum of ``value`` within each series, including the current row."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window)


def with_running_totals(
    df: DataFrame, measures: Iterable[str], order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``cumulative_<name>`` column after each column in ``measures``."""
    measures, columns = set(measures), []
    for name in df.columns:
        columns.append(col(name))
        if name in measures:
            columns.append(
                running_total(name, order_col, by).alias(f"cumulative_{name}")
            )
    return df.select(*columns)


def forward_fill_gaps(
    df: DataFrame,
    period_col: str,
    frequency: Literal["week", "month"],
    by: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill missing periods within each series, setting ``reported`` to false on the added rows."""
    next_period = lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    if frequency == "week":
        span = datediff(next_period, period_col) / 7
        shifted_period = date_add(period_col, col("offset") * 7)
    else:
        span = F.round(months_between(next_period, period_col))
        shifted_period = add_months(period_col, "offset")
    return (
        df.withColumn("span", coalesce(span.cast("int"), lit(1)))
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .withColumns({period_col: shifted_period, "reported": col("offset") == 0})
        .drop("span", "offset")
    )


def resample_weekly(
    df: DataFrame,
    date_col: str,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    last_day: str = "FRI",
) -> DataFrame:
    """Aggregate dated rows by ``week_ending``, zero-filling missing weeks between each series' first and last."""
    weekly_df = (
        df.filter(col(date_col).isNotNull())
        .groupBy(*by, week_ending(date_col, last_day).alias("week_ending"))
        .agg(*(aggregate.alias(name) for name, aggregate in measures.items()))
    )
    zero_filled_measures = [
        when(col("reported"), col(name)).otherwise(0).alias(name) for name in measures
    ]
    return forward_fill_gaps(weekly_df, "week_ending", "week", by).select(
        *by, "week_ending", *zero_filled_measures
    )
