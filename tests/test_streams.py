"""Test that streaming results are unaffected by out-of-order data and micro-batch replays."""

from pathlib import Path

import pytest

from newsloom.plans import loads_sql, streams, streams_sql
from newsloom.sources.landing import Landing
from newsloom.streaming import intake, live_tables
from newsloom.streaming.job import read_record_stream
from tests import awkward_data
from tests.awkward_data import item, page
from tests.support import (
    assert_same_rows,
    commits,
    collect_dicts,
    run_sql,
    table,
    collect_sorted_tuples,
    write_tables,
)

OUT_OF_ORDER_BATCH_FILTERS = (
    "record_no IN (3, 5, 24, 25) OR record_no > 40",
    "record_no < 45",
)


def ingest_records(job, records_df):
    records_df.write.mode("append").parquet(job.inbox)
    job.catch_up(read_record_stream(job.spark, job.inbox))


def simulate_crash_before_commit(job):
    """Delete the latest checkpoint commit to simulate a crash after the batch's writes."""
    commit_log_dir = Path(job.folder) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commit_log_dir.iterdir() if path.name.isdigit()
    )
    (commit_log_dir / str(last_batch_id)).unlink()
    (commit_log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def assert_handles_out_of_order_and_replay(job, dataset, reference_sql):
    first_batch_df, second_batch_df = (
        dataset.read("feed_records").filter(predicate)
        for predicate in OUT_OF_ORDER_BATCH_FILTERS
    )
    ingest_records(job, first_batch_df)
    assert not job.result().isEmpty()
    simulate_crash_before_commit(job)
    ingest_records(job, second_batch_df)
    assert_same_rows(
        collect_dicts(job.result()), run_sql(dataset.folder, reference_sql)
    )


def test_streaming_fact_upsert(spark, awkward, load_settings, tmp_path):
    job = live_tables.StreamingFactUpsert(spark, str(tmp_path), awkward, load_settings)
    assert_handles_out_of_order_and_replay(job, awkward, streams_sql.STREAM_FACT_UPSERT)
    quarantined = [
        record_no
        for (record_no,) in collect_sorted_tuples(job.quarantine.read(), "record_no")
    ]
    assert quarantined == [4, 8, 9, 12, 13, 14, 21, 24, 25, 31, 32, 43]


def test_streaming_topic_counts(spark, awkward, tmp_path):
    rules_df = awkward.read("topic_rules")
    topics_df = awkward.read("dim_topic")
    job = live_tables.StreamingTopicCounts(spark, str(tmp_path), rules_df, topics_df)
    assert_handles_out_of_order_and_replay(
        job, awkward, streams_sql.STREAM_MONTH_TOPIC_COUNTS
    )


def test_weekly_mentions(spark, awkward, tmp_path):
    job = live_tables.WeeklyMentions(spark, str(tmp_path), awkward.read("gazetteer"))
    assert_handles_out_of_order_and_replay(
        job, awkward, streams_sql.STREAM_ENTITY_MENTIONS
    )


def test_daily_delivery_counts(spark, awkward, tmp_path):
    job = intake.DailyDeliveryCounts(spark, str(tmp_path))
    assert_handles_out_of_order_and_replay(
        job, awkward, streams_sql.STREAM_DAILY_INTAKE
    )


def test_stream_deduplicates_versions(spark, data_dir):
    emitted_rows = collect_dicts(streams.stream_distinct_versions(spark, data_dir))
    versions = run_sql(data_dir, streams_sql.VERSION_DELIVERIES)
    version_by_record_no = {
        record_no: row for row in versions for record_no in row.pop("record_nos")
    }
    assert all(
        version_by_record_no[row.pop("record_no")] == row for row in emitted_rows
    )
    assert_same_rows(emitted_rows, versions)


def test_each_site_gets_unique_surrogate_key(spark, awkward_dir):
    sites = collect_dicts(streams.stream_register_sources(spark, awkward_dir))
    new_keys = sorted(site["source_id"] for site in sites if site["is_new"])
    assert new_keys == list(range(13, 13 + len(new_keys)))
    without_new_keys = [
        site | {"source_id": None} if site["is_new"] else site for site in sites
    ]
    assert_same_rows(without_new_keys, run_sql(awkward_dir, streams_sql.SITE_ACTIVITY))


def test_surrogate_keys_are_stable_across_restarts(spark, awkward, warehouse):
    def create_registry():
        return intake.SourceRegistry(
            spark, warehouse.folder, warehouse.table("dim_news_source")
        )

    records_df = awkward.read("feed_records")
    ingest_records(create_registry(), records_df.filter("news_site = 'Late Echo'"))
    simulate_crash_before_commit(create_registry())
    ingest_records(create_registry(), records_df)
    late_echo_df = warehouse.read("dim_news_source").filter("name = 'Late Echo'")
    assert collect_sorted_tuples(late_echo_df) == [(13, "Late Echo")]


def test_run_without_new_files_appends_nothing(spark, tmp_path):
    landing_zone = Landing(spark, tmp_path / "landing")
    job = intake.PageIngestionJob(spark, str(tmp_path))
    row_counts = []
    for pages in (
        [],
        [page(1, [item(1), item(2), item(3)])],
        [page(2, [item(3), item(4)])],
        [],
    ):
        landing_zone.write(table(spark, "raw_pages", pages))
        job.catch_up(landing_zone.read_stream())
        row_counts.append(job.result().count())
    assert row_counts == [0, 3, 5, 5]


def test_loader_processes_each_page_exactly_once(
    spark, warehouse, load_settings, tmp_path
):
    landing_zone = Landing(spark, tmp_path / "landing")
    job = intake.PageLoader(landing_zone, warehouse, load_settings)

    def load_pages(*pages):
        landing_zone.write(table(spark, "raw_pages", pages))
        job.catch_up(landing_zone.read_stream())
        return collect_sorted_tuples(job.result(), "id", "title")

    first_page = page(1, [item(1, title="first"), item(2, title="first")])
    assert load_pages(first_page) == [(1, "first"), (2, "first")]
    revisions = [
        item(1, title="newer", updated_at="2025-01-01T00:00:00Z"),
        item(2, title="older", updated_at=None),
        item(3, title="new site", news_site="New Site"),
    ]
    site_list = page(1, {"news_sites": ["New Site"]}, feed="info")
    rewritten_page = page(1, [item(4, title="never read")])
    expected = [(1, "newer"), (2, "first"), (3, "new site")]
    assert load_pages(rewritten_page, page(2, revisions), site_list) == expected

    commits_before_replay = commits(tmp_path)
    simulate_crash_before_commit(job)
    assert load_pages() == expected and commits(tmp_path) == commits_before_replay


@pytest.mark.parametrize(
    "runs, batch_bytes", [([[0, 1]], 2**20), ([[0, 1]], 1), ([[1], [0]], 1)]
)
def test_load_is_independent_of_run_and_batch_boundaries(
    spark, warehouse, load_settings, shared_dir, tmp_path, runs, batch_bytes
):
    unknown_site_item = item(
        2, title="newest", news_site="Nowhere", updated_at="2030-01-01T00:00:00Z"
    )
    pages = [
        page(1, [item(1, title="first"), item(2, title="loadable")]),
        page(2, [item(1, title="corrected"), unknown_site_item]),
    ]
    landing_zone = Landing(spark, tmp_path / "landing")
    scratch_paths_before = set(shared_dir.glob("*/*"))
    job = intake.PageLoader(landing_zone, warehouse, load_settings)
    for page_indices in runs:
        landing_zone.write(table(spark, "raw_pages", [pages[i] for i in page_indices]))
        job.catch_up(landing_zone.read_stream(max_bytes_per_batch=batch_bytes))
    assert collect_sorted_tuples(job.result(), "id", "title") == [
        (1, "corrected"),
        (2, "loadable"),
    ]
    assert collect_sorted_tuples(warehouse.quarantine.read(), "file_id", "pos") == [
        (2, 2)
    ]
    assert Path(job.folder, "checkpoint/commits/1").exists() == (batch_bytes == 1)
    assert set(shared_dir.glob("*/*")) == scratch_paths_before


@pytest.mark.parametrize("files", [0, 4])
def test_incremental_load_matches_full_load(spark, tmp_path, files):
    """The loads match provided each version of an item is valid and has a distinct `updated_at`."""
    pages = [
        page(
            n,
            [
                item(n),
                item(None),
                item(9, title=str(n), updated_at=f"202{n * 3 % 4}-01-01"),
            ],
        )
        for n in range(files)
    ]
    data_dir = write_tables(tmp_path, **{**awkward_data.TABLES, "raw_pages": pages})
    facts_df = streams.incremental_fact_load(spark, data_dir).withColumnRenamed(
        "id", "article_id"
    )
    assert_same_rows(
        collect_dicts(facts_df.drop("feed")),
        run_sql(data_dir, loads_sql.LOAD_FACT_ARTICLE),
    )
