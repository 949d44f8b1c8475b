"""Test what load jobs persist beyond their returned rows, and their rerun and failure behaviour."""

import json
from dataclasses import replace

import pytest

from newsloom.jobs import daily
from newsloom.sources.landing import Landing
from tests.awkward_data import item, page
from tests.support import commits, table, collect_sorted_tuples


def test_daily_load_starts_new_run_after_previous_run_completes(
    spark, warehouse, load_settings, tmp_path
):
    landing_zone = Landing(spark, tmp_path / "landing")
    for run_number in (1, 2):
        landing_zone.write(
            table(spark, "raw_pages", [page(run_number, [item(run_number)])])
        )
        daily.run_daily(landing_zone, warehouse, load_settings)
    assert collect_sorted_tuples(warehouse.facts(), "id") == [(1,), (2,)]
