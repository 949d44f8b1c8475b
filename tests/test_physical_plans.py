"""Test physical plan properties that affect performance at scale but are not visible in results."""

import re

import pytest

from newsloom.analytics.estimates import find_frequent_terms
from newsloom.operators.entities import possible_names
from newsloom.operators.joins import build_key_filter
from newsloom.plans import estimates, landing, quality, text
from newsloom.schemas import ITEM_KEY_ID_FIRST
from newsloom.sources.warehouse import ParquetDataset
from tests.awkward_data import make_fact_row
from tests.support import get_final_plan, settings, table, collect_sorted_tuples


def count_shuffles(plan):
    return len(re.findall(r"(?<!\w)Exchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        text.fold_ascii,
        text.classify_topic,
        text.extract_keywords,
        text.extract_entities,
        quality.length_guard,
        estimates.approx_items_per_source,
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|authors", plan)


def test_term_sketches_are_merged_in_parallel(spark, sample_dir, as_on_a_cluster):
    dataset = ParquetDataset(spark, sample_dir)
    terms_df = find_frequent_terms(
        dataset.read("feed_records").repartition(16), dataset.read("stop_words")
    )
    assert len(terms_df.inputFiles()) > 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(terms_df))


def test_stream_candidate_phrases_need_no_shuffle_with_large_gazetteer(
    awkward, as_on_a_cluster
):
    phrases_df = possible_names(awkward.read("feed_records"), awkward.read("gazetteer"))
    assert count_shuffles(get_final_plan(phrases_df)) == 0


def test_small_batch_lookup_uses_predicate_pushdown_without_shuffle(spark, warehouse):
    warehouse.table("fact_blog").append(
        table(spark, "fact_blog", [make_fact_row(n) for n in range(500)])
    )
    batch_df = spark.sql(
        "FROM VALUES (7L, 'blogs'), (9L, 'blogs'), (8L, 'reports') AS t(id, feed)"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = warehouse.facts_among(
            build_key_filter(batch_df, ITEM_KEY_ID_FIRST)
        ).select("id", "updated_at")
        plan = get_final_plan(matched_df)
    assert (
        collect_sorted_tuples(matched_df, "id") == [(7,), (9,)]
        and count_shuffles(plan) == 0
    )
    assert "GreaterThanOrEqual(blog_id,7), LessThanOrEqual(blog_id,9)" in plan
    assert "ReadSchema: struct<blog_id:bigint,updated_at:timestamp_ntz>" in plan


def test_feed_page_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(landing.feed_page(spark, sample_dir)),
    )
