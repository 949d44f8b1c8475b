from pyspark.sql.functions import array, col, when

from newsloom.operators import joins
from newsloom.sources.workspace import materialize
from tests.support import (
    get_final_plan,
    get_max_partition_fraction,
    settings,
    collect_sorted_tuples,
)

SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_skewed_df(spark):
    """Create a DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(0, 20_000, numPartitions=8).withColumn("key", key)


def test_only_tables_known_to_be_small_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)

    def get_join_plan(num_rows):
        return get_final_plan(
            spark.range(10).join(joins.broadcast_if_small(spark.range(num_rows)), "id")
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


def test_large_highly_compressed_table_is_not_broadcast(spark):
    topics_df = spark.range(1_000_000).selectExpr(
        "'blogs' AS feed", "id", "id % 8 AS topic_id"
    )
    topics_df = materialize(topics_df, "topics")
    facts_df = spark.range(0, 2_000_000, 100).selectExpr("'blogs' AS feed", "id")
    result_df = (
        joins.salted_lookup(facts_df, topics_df, ["feed", "id"])
        .groupBy("topic_id")
        .count()
    )
    assert "Broadcast" not in get_final_plan(result_df)
    assert collect_sorted_tuples(result_df) == [(None, 10_000), (0, 5_000), (4, 5_000)]


def test_lookup_supports_aqe_skew_join(spark, as_on_a_cluster):
    df = create_skewed_df(spark)
    with settings(spark, SKEW_JOIN_CONFIG):
        assert "skew=true" in get_final_plan(
            joins.lookup(df, df.groupBy("key").count(), "key")
        )


def test_salted_lookup_reduces_skew_and_matches_left_join(spark, as_on_a_cluster):
    df = create_skewed_df(spark)
    counts_df = df.filter("key < 100").groupBy("key").count()
    result_df = joins.salted_lookup(df, counts_df, "key")
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        df.join(counts_df, "key", "left"), "id", "key", "count"
    )
    assert get_max_partition_fraction(result_df) < 0.2


def test_lookup_elements_preserves_order_duplicates_and_rows_without_elements(spark):
    df = spark.createDataFrame(
        [(1, ["b", "?", "a", None, "b"]), (2, []), (3, None)],
        "id int, letters array<string>",
    )
    lookup_df = spark.createDataFrame([("a", 1), ("b", 2)])
    result_df = joins.lookup_elements(
        df, ["id"], col("letters"), lookup_df, into="numbers"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, ["b", "?", "a", None, "b"], [2, 1, 2]),
        (2, [], []),
        (3, None, []),
    ]


def test_lookup_elements_supports_aqe_skew_join(spark, as_on_a_cluster):
    df = create_skewed_df(spark)
    result_df = joins.lookup_elements(
        df, ["id"], array("key"), df.groupBy("key").count(), "uses"
    )
    # Lower the skew factor: the hot key's partition compresses to under 5x the median size.
    skew_factor_config = {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3"}
    with settings(spark, SKEW_JOIN_CONFIG | skew_factor_config):
        assert "skew=true" in get_final_plan(result_df)
