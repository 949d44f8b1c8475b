"""The daily job: load publishers first, then the three feeds concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable

from newsloom.concurrency import map_concurrently
from newsloom.jobs.loading import load_pages, load_sources
from newsloom.operators.facts import LoadSettings
from newsloom.schemas import FEEDS, Feed
from newsloom.sources.files import Location
from newsloom.sources.landing import INFO, Landing
from newsloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY = "daily"
SOURCES_TASK = "sources"


class DailyRunError(RuntimeError):
    """Raised when some feeds fail. The others are stored; rerun with the same id to resume."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"these feeds failed: {', '.join(sorted(failures))}")
        self.failures = failures


def run_daily(
    landing: Landing, warehouse: Warehouse, settings: LoadSettings, run_id: str = DAILY
) -> list[str]:
    """Load a landing zone into the warehouse and return the names of the tasks that ran.

    Each completed task writes a checkpoint marker. If the last run under ``run_id`` is incomplete,
    it is resumed and completed tasks are skipped; otherwise a new run starts. Tasks are idempotent:
    one interrupted between writing its rows and its marker reruns without adding duplicates.
    """
    checkpoint_dir = _resolve_checkpoint_dir(
        Location(warehouse.spark, f"{warehouse.folder}/_runs/{run_id}")
    )
    completed_tasks = set(checkpoint_dir.names())
    executed_tasks: list[str] = []
    failures: dict[str, Exception] = {}

    def run_once(task: str, action: Callable[[], object]) -> None:
        if task in completed_tasks:
            log.info("run %s: %s is done already", run_id, task)
            return
        action()
        (checkpoint_dir / task).create_marker()
        executed_tasks.append(task)

    def load_feed(feed: Feed) -> None:
        try:
            run_once(
                feed.name,
                lambda: load_pages(
                    landing.read(feed.name), warehouse, settings, [feed]
                ),
            )
        except Exception as error:
            log.warning("run %s: %s failed: %s", run_id, feed.name, error)
            failures[feed.name] = error

    run_once(SOURCES_TASK, lambda: load_sources(landing.read(INFO), warehouse))
    map_concurrently(warehouse.spark, FEEDS, load_feed)
    if failures:
        raise DailyRunError(failures) from next(iter(failures.values()))
    return executed_tasks


def _resolve_checkpoint_dir(runs_dir: Location) -> Location:
    """Return the last run's numbered directory if that run is incomplete, otherwise the next one."""
    last_run = max(
        (int(name) for name in runs_dir.names() if name.isdigit()), default=0
    )
    is_complete = len((runs_dir / str(last_run)).names()) > len(FEEDS)
    return runs_dir / str(last_run + is_complete)
