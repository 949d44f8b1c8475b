"""Pruning of the landing zone, which accumulates duplicate items with every pull."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from newsloom.concurrency import together
from newsloom.operators.constraints import ConstraintError
from newsloom.operators.joins import broadcast_if_small
from newsloom.operators.pages import parse_page_entries
from newsloom.schemas import ITEM_KEY_ID_FIRST
from newsloom.sources.landing import Landing
from newsloom.sources.table import publish
from newsloom.sources.workspace import materialize, scratch


@scratch()
def prune_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Copy the pages that contain any item's latest version to ``landing`` in a new folder.

    Malformed files are quarantined in ``set_aside``. The source files are never modified or deleted.
    Each file's outcome is published as ``outcomes``, and returned, only after the new landing zone
    has been read back and verified to contain the same latest versions.
    """
    spark = pages.sparkSession
    pruned = Landing(spark, f"{folder}/landing")
    quarantine = Landing(spark, f"{folder}/set_aside")
    versions = materialize(_extract_record_versions(pages), "entries")
    latest_versions = materialize(_newest(versions), "newest")
    outcomes = materialize(_outcomes(pages, versions, latest_versions), "outcomes")

    def copy_pages(outcome: str, target: Landing) -> None:
        matching_files = broadcast_if_small(outcomes.filter(col("outcome") == outcome))
        target.write(
            pages.join(matching_files, ["file_id", "feed"], "left_semi"), if_empty=""
        )

    together(
        spark,
        lambda: copy_pages("kept", pruned),
        lambda: copy_pages("set_aside", quarantine),
    )
    if missing_count := latest_versions.exceptAll(
        _newest(_extract_record_versions(pruned.read()))
    ).count():
        raise ConstraintError(
            f"{pruned.location.uri} lacks the newest version of {missing_count} items"
        )
    return publish(outcomes, f"{folder}/outcomes")


def _extract_record_versions(pages: DataFrame) -> DataFrame:
    """Return the version of each record, plus a row with a null ``pos`` for each malformed file."""
    return parse_page_entries(pages, ["id", "updated_at"]).drop("unreadable_body")


def _newest(versions: DataFrame) -> DataFrame:
    latest = F.max(struct("updated_at", "file_id", "pos")).alias("version")
    return (
        versions.dropna(subset="id")
        .groupBy(*ITEM_KEY_ID_FIRST)
        .agg(latest)
        .select(*ITEM_KEY_ID_FIRST, "version.*")
    )


def _outcomes(
    pages: DataFrame, versions: DataFrame, latest_versions: DataFrame
) -> DataFrame:
    file_key = ["file_id", "feed"]
    record_counts = versions.groupBy(file_key).agg(count("pos").alias("records"))
    latest_counts = latest_versions.groupBy(file_key).agg(
        count("*").alias("newest_records")
    )
    # A valid but empty page has no version rows, so its count is null rather than 0.
    outcome = (
        when(col("records") == 0, "set_aside")
        .when(col("newest_records") > 0, "kept")
        .otherwise("dropped")
    )
    return (
        pages.select(file_key)
        .join(record_counts, file_key, "left")
        .join(latest_counts, file_key, "left")
        .withColumn("outcome", outcome)
        .fillna(0, ["records", "newest_records"])
    )
