"""Test that ordering operators match native windows while splitting large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, struct, when, xxhash64

from newsloom.operators import ordering
from tests.support import get_max_partition_fraction, settings, collect_sorted_tuples


def build_time_ordered_window():
    return Window.partitionBy("group").orderBy("time")


@pytest.fixture
def rows(spark, as_on_a_cluster):
    group_key = when(col("id") < 700, "hot").when(
        col("id") < 950, F.hex(col("id") % 40)
    )
    return spark.range(1000).select(
        group_key.alias("group"), xxhash64("id").alias("time"), "id"
    )


def test_running_totals(rows):
    result_df = ordering.with_running_total(
        rows, ["group"], ["time"], col("id"), "total"
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        rows.withColumn("total", F.sum("id").over(build_time_ordered_window()))
    )
    assert get_max_partition_fraction(result_df) < 0.3


def test_global_row_numbers(rows):
    result_df = ordering.with_row_number(rows, [], [desc("id")], "place")
    assert collect_sorted_tuples(result_df, "place", "id") == [
        (row_number, 1000 - row_number) for row_number in range(1, 1001)
    ]


def test_neighbours_match_lag_and_lead(rows):
    row_struct = struct("time", "id")
    window_columns = [
        expr.over(build_time_ordered_window())
        for expr in (F.row_number(), lag(row_struct), lead(row_struct))
    ]
    result_df = ordering.with_neighbours(rows, ["group"], "time", carry=["id"])
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        rows.select("*", *window_columns)
    )


def test_top_per_group_above_window_group_limit_threshold(spark, rows):
    expected = collect_sorted_tuples(
        ordering.top_per_group(rows, ["group"], ["time"], 7)
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}):
        assert (
            collect_sorted_tuples(ordering.top_per_group(rows, ["group"], ["time"], 7))
            == expected
        )
