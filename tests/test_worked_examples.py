"""Test queries against results computed by hand from their intended behaviour. All names are fictional."""

from datetime import date

from newsloom.plans import items, landing, trends
from tests.awkward_data import author, make_fact_row, item, page, record
from tests.support import at, collect_sorted_tuples, write_tables

TOPICS = [(1, "Launches"), (2, "Networks")]


def test_forecast_extrapolates_yearly_trend(spark, tmp_path):
    """December counts are 1, 2 and 3, so volume grows by one item per year in one of twelve months."""
    facts = [
        make_fact_row(10 * year + n, month=f"202{year}-12")
        for year in (1, 2, 3)
        for n in range(year)
    ]
    data_dir = write_tables(tmp_path, fact_blog=facts * 2, dim_topic=TOPICS)
    months = [at(f"2024-{month:02d}-01") for month in range(1, 13)]
    assert collect_sorted_tuples(trends.forecast_topic_volume(spark, data_dir)) == [
        *((1, month, 0.1667) for month in months[:11]),
        (1, months[11], 2.1667),
        *((2, month, 0) for month in months),
    ]


def test_topic_share_trend_uses_one_and_twelve_calendar_month_lags(spark, tmp_path):
    topic_months = [
        (1, "2023-03"),
        (1, "2024-02"),
        (1, "2024-02"),
        *[(1, "2024-03")] * 3,
        (2, "2024-03"),
    ]
    facts = [
        make_fact_row(n, topic_id=topic, month=month)
        for n, (topic, month) in enumerate(topic_months)
    ]
    data_dir = write_tables(tmp_path, fact_blog=facts * 2, dim_topic=TOPICS)
    assert collect_sorted_tuples(trends.topic_share_trend(spark, data_dir))[2:] == [
        (at("2024-02-01"), 1, "Launches", 2, 1.0, 0, 0, None),
        (at("2024-02-01"), 2, "Networks", 0, 0.0, 0, 0, None),
        (at("2024-03-01"), 1, "Launches", 3, 0.75, 2, 1, 0.5),
        (at("2024-03-01"), 2, "Networks", 1, 0.25, 0, 0, None),
    ]


def test_feed_health_uses_latest_version_and_first_pull_per_item(spark, tmp_path):
    records = [
        record(1, 1, None, pulled_at="2024-03-03T06:00"),
        record(2, 1, "Text.", pulled_at="2024-03-20"),
        record(
            3, 2, " \n", published_at="2024-03-01T07:30", pulled_at="2024-03-03T07:31"
        ),
        record(4, 3, published_at="1970-01-01"),
    ]
    result_df = items.source_feed_health(
        spark, write_tables(tmp_path, feed_records=records)
    )
    assert collect_sorted_tuples(result_df) == [
        ("Sky Post", 3, 1, 1, 1, at("2024-03-01T07:30"), 1.5)
    ]


def test_author_directory_keeps_latest_value_per_social_account(spark, tmp_path):
    later_fields = {
        "updated_at": "2024-04-01",
        "published_at": "2024-03-09",
        "news_site": "Late Echo",
    }
    records = [
        record(
            1,
            1,
            authors=[author("Zoë Quill", x="@old", youtube="zq"), author("ZOE QUILL")],
        ),
        record(
            2,
            2,
            authors=[author(" zoe quill", x="@new", youtube=""), author(None)],
            **later_fields,
        ),
    ]
    result_df = items.author_directory(
        spark, write_tables(tmp_path, feed_records=records)
    )
    assert collect_sorted_tuples(result_df) == [
        ("zoe quill", 2, 2, at("2024-03-09"), "@new", "zq", *[None] * 4)
    ]


def test_day_without_parseable_records_is_reported_as_missed(spark, tmp_path):
    bodies = {1: [item(1)], 2: [None, 1], 4: "[{", 5: [item(2)], 6: []}
    pages = [
        page(day, body, landed_at=f"2024-04-0{day}") for day, body in bodies.items()
    ]
    assert collect_sorted_tuples(
        landing.missed_pull_days(spark, write_tables(tmp_path, raw_pages=pages))
    ) == [
        ("articles", date(2024, 4, 2), date(2024, 4, 4), 3, 2),
        ("articles", date(2024, 4, 6), date(2024, 4, 6), 1, 1),
    ]


def test_classifies_sources_by_listing_status(spark, tmp_path):
    bodies = [
        '{"news_sites": ["a", "b"]}',
        '{"news_sites": ["a", "c"]}',
        '{"news_sites": []}',
    ]
    info_files = [
        (n, "info.json", at(f"2024-04-0{n}"), body) for n, body in enumerate(bodies, 1)
    ]
    records = [record(n, n, news_site=site) for n, site in enumerate("aabd")]
    data_dir = write_tables(tmp_path, feed_records=records, info_files=info_files)
    actual = collect_sorted_tuples(
        items.source_listing_status(spark, data_dir), "news_site", "items", "status"
    )
    assert actual == [
        ("a", 2, "active"),
        ("b", 1, "delisted"),
        ("c", 0, "silent"),
        ("d", 1, "unlisted"),
    ]
