"""Tests that results are unchanged after losing the executors that hold shuffle output."""

import pytest

from rxmill.llm import queries
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "report",
    [
        queries.documents_without_repeats,
        queries.near_copy_groups,
        queries.packing_plan,
        queries.best_matches,
    ],
    ids=lambda report: report.__name__,
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, small_dir, configure, report
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = report(spark, small_dir)
    expected = report_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(report_df.collect(), expected)
