"""Test that long summaries are processed in full, without truncation."""

import pytest

from newsloom.plans import quality, text
from tests import awkward_data
from tests.support import collect_sorted_tuples, write_tables

SENTENCE, REPEATS = "Vondel vóted. ", 70_000


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    records = [
        awkward_data.record(1, 1, SENTENCE * REPEATS + "Ada Quill flew a rocket")
    ] * 2
    tables = awkward_data.TABLES | {"feed_records": records}
    return write_tables(tmp_path_factory.mktemp("long"), **tables)


def test_topic_and_keywords(spark, long_dir):
    assert collect_sorted_tuples(text.classify_topic(spark, long_dir)) == [
        (1, "Launches", 10)
    ]
    expected_keywords = "ada, flew, quill, rocket, vondel, voted"
    assert collect_sorted_tuples(text.extract_keywords(spark, long_dir)) == [
        (1, expected_keywords, 6)
    ]


def test_entity_extraction(spark, long_dir):
    expected_entities = "Vondel (GPE), " * REPEATS + "Ada Quill (PERSON)"
    assert collect_sorted_tuples(text.extract_entities(spark, long_dir)) == [
        (1, expected_entities, REPEATS + 1)
    ]
    assert collect_sorted_tuples(
        quality.length_guard(spark, long_dir), "actual_length"
    ) == [(len(expected_entities),)]
    last_mention_df = text.entity_mentions(spark, long_dir).filter(
        "phrase = 'Ada Quill'"
    )
    assert collect_sorted_tuples(last_mention_df, "start_pos") == [
        (len(SENTENCE) * REPEATS + 1,)
    ]
