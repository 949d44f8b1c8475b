import hashlib
import re

import pytest
from pyspark.sql.functions import col, when

from newsloom.llm import exact_dedup, queries, queries_sql
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    frame,
    prose,
    run_sql,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_final_plan,
    collect_sorted_tuples,
)

LONG_TEXT = prose(200_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "hot") for n in range(100, 130)),
    *[(10, LONG_TEXT), (11, LONG_TEXT), (12, LONG_TEXT + ".")],
    *[(20, "twice"), (20, "twice"), (None, "twice"), (None, "no id")],
]


@pytest.mark.parametrize("counters", [1, 1000])
def test_duplicate_groups_match_brute_force_on_both_code_paths(spark, counters):
    expected = []
    for doc_id, text in ROWS:
        ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    result_df = exact_dedup.exact_duplicate_groups(frame(spark, ROWS), counters)
    assert sorted(collect_sorted_tuples(result_df), key=str) == sorted(
        expected, key=str
    )


def test_finds_exactly_the_frequent_digests_across_multiple_sketches(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_RUN_BITS", 5)
    n = col("id")
    digest = when(n < 210, -1).when(n % 3 == 0, -2).when(n % 4 == 0, -3).otherwise(n)
    digests = (
        spark.range(0, 1000, numPartitions=4).select(n, digest).toDF("doc_id", "digest")
    )
    assert collect_sorted_tuples(exact_dedup.find_frequent_digests(digests, 4)) == [
        (-2, 999, 264),
        (-1, 209, 210),
    ]


def test_keeps_one_complete_row_per_distinct_text(spark):
    docs = frame(spark, ROWS[:-2])
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert_rows_preserved(
        deduplicated_df, docs, [2, 3, 4, 5, -6, 2**40, 129, 11, 12, 20]
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.exact_duplicate_groups(frame(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_same_rows(
        collect_dicts(result_df), run_sql(sample_dir, queries_sql.EXACT_DUPLICATES)
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
