"""Test that approximate results are within their error bounds of the exact values."""

from datetime import date

from newsloom.analytics.estimates import estimate_distinct_keywords_between
from newsloom.plans import estimates, estimates_sql
from newsloom.sources.table import read_published
from tests.support import collect_dicts, run_sql, collect_sorted_tuples


def assert_close_counts(estimated, exact, column):
    """Assert that the counts in `column` are within tolerance and all other columns match.

    Relative error must be at most 5% for 95% of the counts and at most 15% for all of them.
    Absolute differences of up to 2 are always accepted.
    """

    def counts_by_key(rows):
        return {
            tuple(row[name] for name in row if name != column): row[column]
            for row in rows
        }

    estimated, exact = counts_by_key(estimated), counts_by_key(exact)
    assert estimated.keys() == exact.keys()
    relative_errors = [
        abs(estimated[key] / n - 1)
        for key, n in exact.items()
        if abs(estimated[key] - n) > 2
    ]
    assert all(error <= 0.15 for error in relative_errors)
    assert sum(error > 0.05 for error in relative_errors) <= 0.05 * len(exact)


def test_distinct_keywords(spark, data_dir):
    estimated = collect_dicts(estimates.approx_distinct_keywords(spark, data_dir))
    exact = run_sql(data_dir, estimates_sql.EXACT_DISTINCT_KEYWORDS)
    assert_close_counts(estimated, exact, "distinct_keywords")


def test_stored_sketches_support_month_range_queries(spark, awkward_dir, tmp_path):
    estimates.approx_distinct_keywords(spark, awkward_dir, str(tmp_path))
    sketches_df = read_published(spark, f"{tmp_path}/keyword_sketches")
    result_df = estimate_distinct_keywords_between(
        sketches_df, date(2023, 3, 1), date(2023, 6, 1)
    )
    assert collect_sorted_tuples(result_df) == [(1, 18, 3), (2, 4, 1)]


def test_items_per_source(spark, data_dir):
    estimated = collect_dicts(estimates.approx_items_per_source(spark, data_dir))
    assert_close_counts(
        estimated, run_sql(data_dir, estimates_sql.EXACT_ITEMS_PER_SOURCE), "items"
    )


def test_frequent_keywords(spark, data_dir):
    estimated = dict(
        collect_sorted_tuples(estimates.approx_frequent_keywords(spark, data_dir))
    )
    rows = run_sql(data_dir, estimates_sql.EXACT_TERM_OCCURRENCES)
    exact = {row["term"]: row["occurrences"] for row in rows}
    tolerance = 0.0005 * sum(exact.values())
    assert {
        term for term, count in exact.items() if count >= 2 * tolerance
    } <= estimated.keys()
    for term, estimate in estimated.items():
        assert exact[term] >= tolerance and abs(estimate - exact[term]) <= tolerance


def test_text_length_quantiles(spark, data_dir):
    estimated = estimates.approx_text_length_quantiles(spark, data_dir).collect()
    rows = run_sql(data_dir, estimates_sql.SORTED_TEXT_LENGTHS)
    exact = {(row["feed"], row["column_name"]): row["lengths"] for row in rows}
    assert len(estimated) == 4 * len(exact)
    for row in estimated:
        lengths = exact[row.feed, row.column_name]
        assert (row.value_count, row.max_length) == (len(lengths), lengths[-1])
        target_rank, tolerance = (
            len(lengths) * row.per_mille / 1000,
            0.0005 * len(lengths) + 1,
        )
        valid_lengths = [
            length
            for rank, length in enumerate(lengths, 1)
            if abs(rank - target_rank) <= tolerance
        ]
        assert row.length_estimate in valid_lengths
