"""Test that partition-dependent and stateful jobs stay correct when shuffle output is lost mid-run."""

import pytest
from pyspark.sql.functions import col

from tallyhall.catalogue import jobs
from tallyhall.operators.components import connected_components
from tests.support import assert_same_rows, losing_the_executor, query
from tests.test_against_sql import STATEMENTS


@pytest.mark.parametrize(
    "job",
    [
        "media_union_sorted",
        "grant_revision_diff",
        "media_monthly_refresh",
        "stream_event_coverage",
    ],
)
def test_job_recovers_from_executor_loss(spark, awkward_dir, job):
    with losing_the_executor(spark):
        rows = jobs()[job](spark, awkward_dir).collect()
    assert_same_rows(rows, query(awkward_dir, STATEMENTS[job]).fetchall())


def test_connected_components_recovers_from_executor_loss(spark):
    with losing_the_executor(spark):
        components_df = connected_components(
            spark.range(0, 600, 1, 5).withColumn("next", col("id") + 2)
        )
        assert [
            size for _, size in components_df.groupBy("component").count().collect()
        ] == [301, 301]
