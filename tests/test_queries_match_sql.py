"""Test that every query with a reference SQL definition returns the same rows as that SQL."""

from importlib import import_module

import pytest

from newsloom.concurrency import map_concurrently
from newsloom.plans.catalog import all_queries
from tests.support import assert_same_rows, collect_dicts, run_sql


def get_reference_sql(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def assert_matches_reference_sql(spark, query, folder):
    assert_same_rows(
        collect_dicts(query(spark, folder)), run_sql(folder, get_reference_sql(query))
    )


QUERIES_WITH_REFERENCE_SQL = [
    query for query in all_queries().values() if get_reference_sql(query)
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, random_dir, empty_dir, query
):
    folders = [sample_dir, awkward_dir, random_dir, empty_dir]
    map_concurrently(
        spark,
        folders,
        lambda folder: assert_matches_reference_sql(spark, query, folder),
    )


@pytest.mark.parametrize(
    "name",
    [
        "classify_topic_whole_word",
        "topic_rule_audit",
        "extract_keywords",
        "keywords_tfidf_top",
        "entity_mentions",
        "landing_page_counts",
        "item_revision_history",
        "source_feed_health",
        "story_threads",
        "entity_cooccurrence",
        "entity_rank",
        "stream_entity_mentions",
    ],
)
def test_large_table_plans_match_reference_sql(
    spark, awkward_dir, as_on_a_cluster, name
):
    assert_matches_reference_sql(spark, all_queries()[name], awkward_dir)
