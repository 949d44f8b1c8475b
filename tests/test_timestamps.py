from datetime import date

from newsloom.functions import timestamps
from tests.support import at, evaluate_expression


def test_parse_utc_converts_iso_8601_strings(spark):
    cases = {
        "2024-03-10T02:30:00.123456Z": at("2024-03-10T02:30:00.123456"),
        "2024-01-01T00:15:00+00:30": at("2023-12-31T23:45:00"),
        "2024-03-31T22:30:00-05:30": at("2024-04-01T04:00:00"),
        "2024-03-31T22:30:00-0030": at("2024-03-31T23:00:00"),
        "2024-03-31T22:30+02": at("2024-03-31T20:30:00"),
        "20240101T101010Z": at("2024-01-01T10:10:10"),
        "2024-01-01T10:10:10,5Z": at("2024-01-01T10:10:10.5"),
        "2024-03-31": at("2024-03-31"),
    }
    assert evaluate_expression(spark, timestamps.parse_utc, cases) == list(
        cases.values()
    )


def test_parse_utc_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "now",
        "2024",
        "2024-02-30T00:00:00Z",
        "2024-01-01T00:00:00+99:00",
    ]
    assert evaluate_expression(spark, timestamps.parse_utc, texts) == [None] * len(
        texts
    )


def test_month_and_week_start_ignore_session_time_zone(spark):
    boundaries = ["2024-03-31T23:59:59.999999Z", "2024-04-01T00:00:00Z"]
    months = evaluate_expression(
        spark, lambda t: timestamps.month_start(timestamps.parse_utc(t)), boundaries
    )
    weeks = evaluate_expression(
        spark, lambda t: timestamps.week_start(timestamps.parse_utc(t)), boundaries
    )
    assert months == [at("2024-03-01"), at("2024-04-01")]
    assert weeks == [date(2024, 3, 25), date(2024, 4, 1)]
