import json

import pytest

from newsloom.jobs.landing import land_site_list
from newsloom.jobs.pruning import prune_pages
from newsloom.operators.facts import get_unreadable_files
from newsloom.operators.pages import parse_page_entries, filter_parsed_records
from newsloom.plans import landing, landing_sql
from newsloom.plans.common_sql import ITEMS
from newsloom.schemas import RECORD_SCHEMA
from newsloom.sources.landing import Landing
from newsloom.sources.table import read_published
from newsloom.sources.warehouse import Warehouse
from tests.awkward_data import item, page
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    table,
    collect_sorted_tuples,
)


def test_feeds_are_paginated_newest_first(spark, data_dir):
    pages = collect_dicts(landing.land_feed_pages(spark, data_dir))
    assert len({row.pop("file_name") for row in pages}) == len(pages)
    assert_same_rows(pages, run_sql(data_dir, landing_sql.LANDED_PAGE_CONTENTS))


def test_landed_records_round_trip(spark, awkward_dir, tmp_path):
    landing.land_feed_pages(spark, awkward_dir, str(tmp_path), page_size=7)
    records_df = filter_parsed_records(
        parse_page_entries(Landing(spark, f"{tmp_path}/landing").read())
    )
    items = run_sql(
        awkward_dir,
        f"WITH {ITEMS} SELECT feed, {', '.join(RECORD_SCHEMA.names)} FROM items",
    )
    assert_same_rows(
        collect_dicts(records_df.select("feed", *RECORD_SCHEMA.names)), items
    )

    totals = dict(
        collect_sorted_tuples(read_published(spark, f"{tmp_path}/feed_totals"))
    )
    assert totals == {
        "articles": len(items) - 4,
        "blogs": 2,
        "podcasts": 1,
        "reports": 1,
    }
    (report,) = json.loads(next(tmp_path.glob("landing/reports/*.json")).read_text())
    assert list(report) == RECORD_SCHEMA.names
    assert report["published_at"] == "2024-03-01T06:00:00.000000Z"


@pytest.mark.parametrize("land", [landing.land_feed_pages, landing.land_site_list])
def test_landing_rerun_preserves_existing_files(spark, awkward_dir, tmp_path, land):
    def read_landed_files():
        return {path: path.read_bytes() for path in tmp_path.glob("landing/*/*.json")}

    land(spark, awkward_dir, str(tmp_path))
    existing_files = read_landed_files()
    land(spark, awkward_dir, str(tmp_path))
    assert existing_files.items() < read_landed_files().items()
    assert len(read_landed_files()) == 2 * len(existing_files)


def test_empty_site_list_still_writes_document(spark, empty_dir, tmp_path):
    landing.land_site_list(spark, empty_dir, str(tmp_path))
    (document_path,) = tmp_path.glob("landing/info/*.json")
    assert json.loads(document_path.read_text())["news_sites"] == []


def test_large_site_list_writes_single_document(spark, tmp_path):
    sites_df = spark.range(300_000).selectExpr("""concat('Site "é', id) AS news_site""")
    actual = (
        land_site_list(sites_df, Landing(spark, tmp_path))
        .toArrow()
        .sort_by("pos")
        .to_pydict()
    )
    (document_path,) = tmp_path.glob("info/*.json")
    expected = sorted(f'Site "é{site_id}' for site_id in range(300_000))
    assert (
        json.loads(document_path.read_text())["news_sites"]
        == actual["name"]
        == expected
    )
    assert actual["pos"] == list(range(1, 300_001))


def test_parser_accepts_duplicate_json_keys_and_rejects_trailing_text(spark):
    bodies = [
        '[{"id": 5, "id": 6, "extra": {"k": 1, "k": 2}}, {"id": 7, "title": {"a": 1}, "url": 1}]',
        '[{"id": 8}], "end of document"] junk',
        '[{"id": 9}] []',
    ]
    pages_df = table(
        spark.newSession(),
        "raw_pages",
        [page(n, body) for n, body in enumerate(bodies)],
    )
    assert collect_sorted_tuples(
        parse_page_entries(pages_df), "file_id", "id", "title", "url", "unreadable_body"
    ) == [
        (0, 6, None, None, None),
        (0, 7, None, "1", None),
        (1, None, None, None, bodies[1]),
        (2, None, None, None, bodies[2]),
    ]


def test_pruning_copies_files_unchanged_and_is_idempotent(spark, tmp_path):
    updated_item = item(1, updated_at="2030-01-01T00:00:00Z")
    pages = [
        page(1, [item(1)]),
        page(2, [updated_item, item(2)]),
        page(3, [item(1), item(None)]),
    ]
    pages += [page(4, []), page(5, ""), page(6, "[{"), page(7, [item(1)], feed="blogs")]
    outcomes_df = prune_pages(table(spark, "raw_pages", pages), f"{tmp_path}/once")
    assert collect_sorted_tuples(outcomes_df.drop("feed")) == [
        (1, 1, 0, "dropped"),
        (2, 2, 2, "kept"),
        (3, 2, 0, "dropped"),
        (4, 0, 0, "dropped"),
        (5, 0, 0, "set_aside"),
        (6, 0, 0, "set_aside"),
        (7, 1, 1, "kept"),
    ]
    assert (tmp_path / "once/landing/articles/page_2.json").read_text() == pages[1][-1]
    assert {path.read_text() for path in tmp_path.glob("once/set_aside/*/*.json")} == {
        "",
        "[{",
    }
    rerun_df = prune_pages(
        Landing(spark, tmp_path / "once/landing").read(), f"{tmp_path}/twice"
    )
    assert collect_sorted_tuples(rerun_df, "file_id", "outcome") == [
        (2, "kept"),
        (7, "kept"),
    ]


def test_feed_names_cannot_cause_path_traversal(spark, tmp_path):
    documents = [
        (-1, "../up", "[]"),
        (2, "_hidden", "é"),
        (3, "", "0"),
        (4, "a b%", "{}"),
    ]
    landing_zone = Landing(spark, tmp_path / "landing")
    landing_zone.write(
        spark.createDataFrame(documents, "file_id long, feed string, body string")
    )
    assert (
        collect_sorted_tuples(landing_zone.read(), "file_id", "feed", "body")
        == documents
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_empty_file_is_reported_as_unreadable(spark, tmp_path):
    landing_zone = Landing(spark, tmp_path)
    landing_zone.write(table(spark, "raw_pages", [page(1, "")]))
    assert collect_sorted_tuples(
        get_unreadable_files(parse_page_entries(landing_zone.read())), "file_id"
    ) == [(1,)]


def test_pagination_has_no_overlaps_or_gaps(spark, awkward_dir):
    page_dfs = [
        landing.feed_page(spark, awkward_dir, offset, 15) for offset in (0, 15, 30)
    ]
    actual = [row for page_df in page_dfs for row in collect_dicts(page_df)]
    assert_same_rows(actual, run_sql(awkward_dir, landing_sql.FEED_PAGE))
    with pytest.raises(ValueError):
        landing.feed_page(spark, awkward_dir, offset=-1)


def test_unreadable_files_are_quarantined_with_full_content(spark, awkward, tmp_path):
    landing.parse_feed_pages(spark, awkward.folder, str(tmp_path))
    quarantined_df = Warehouse(spark, str(tmp_path)).quarantine.read()
    malformed_df = awkward.read("raw_pages").filter("file_id IN (13, 14, 15, 17, 18)")
    assert collect_sorted_tuples(
        quarantined_df, "file_id", "content"
    ) == collect_sorted_tuples(malformed_df, "file_id", "body")
