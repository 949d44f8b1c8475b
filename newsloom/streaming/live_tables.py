"""Streaming jobs that maintain facts and reports as new, duplicate and revised items arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from newsloom.concurrency import together
from newsloom.functions.timestamps import month_start, week_start
from newsloom.operators.constraints import fit_lengths
from newsloom.operators.dimensions import with_topic_id
from newsloom.operators.entities import known_names, possible_names
from newsloom.operators.facts import (
    FACT_FIELDS,
    LoadSettings,
    filter_valid_rows,
    describe,
    get_rejected_rows,
    resolve_keys,
)
from newsloom.operators.folding import fold, normalize_item_summaries
from newsloom.operators.joins import build_key_filter
from newsloom.operators.topics import with_topic
from newsloom.operators.versions import (
    PULL_ORDER,
    get_latest_items,
    filter_new_or_updated,
)
from newsloom.schemas import (
    ITEM_KEY_ID_FIRST,
    DATE,
    FACT_BODY_SCHEMA,
    ITEM_KEY,
    LONG,
    TEXT,
    UTC,
    struct_of,
)
from newsloom.sources.warehouse import QUARANTINE_SCHEMA, QUARANTINE_KEY, Tables
from newsloom.sources.workspace import materialize, scratch
from newsloom.streaming.job import RecordStreamJob, batch_tag, upsert_into

# Grouping columns for item counts within each feed.
_GROUP_KEY_FIELDS = {"month_start": UTC, "topic": TEXT}


class StreamingFactUpsert(RecordStreamJob):
    """Upserts micro-batches into a fact table, enriching and writing only new or updated rows."""

    fields = ("record_no", "feed", *FACT_FIELDS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimensions: Tables,
        settings: LoadSettings,
    ):
        super().__init__(spark, folder)
        self.dimensions = dimensions
        self.settings = settings
        id_schema = struct_of(feed=TEXT, id=LONG, record_no=LONG)
        self.facts = self.table(
            "facts", StructType([*id_schema, *FACT_BODY_SCHEMA]), ITEM_KEY
        )
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA, QUARANTINE_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*self.fields).writeStream.foreachBatch(self.merge)

    def result(self) -> DataFrame:
        return self.facts.read().drop("record_no")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch idempotently: a full or partial replay has no effect."""
        settings = self.settings
        resolved = resolve_keys(
            batch, ["record_no"], settings.topic_rules, self.dimensions
        )
        with scratch():
            resolved = materialize(resolved, "batch")
            value_cols = [name for name in resolved.columns if name not in ITEM_KEY]
            existing = self.facts.read(
                only=build_key_filter(resolved, ITEM_KEY_ID_FIRST)
            )
            rejected = get_rejected_rows(resolved).distinct()
            updates = (
                filter_new_or_updated(
                    get_latest_items(filter_valid_rows(resolved), *value_cols), existing
                )
                .transform(describe, ITEM_KEY_ID_FIRST, settings)
                .transform(fit_lengths, settings.length_policy)
            )
            together(
                self.spark,
                lambda: self.facts.upsert(updates, batch_tag(batch_id)),
                lambda: self.quarantine.append_missing(
                    rejected, build_key_filter(rejected, ["record_no"])
                ),
            )


class StreamingTopicCounts(RecordStreamJob):
    """Counts items per feed, month and topic, adjusting when a revision changes month or topic.

    Streaming aggregations do not support retractions, so the job stores each item's current group.
    Each micro-batch increments the count of an item's new group and decrements its previous one.
    """

    fields = (*ITEM_KEY, *PULL_ORDER, "published_at", "summary")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic_rules: DataFrame,
        dim_topic: DataFrame,
    ):
        super().__init__(spark, folder)
        self.topic_rules = topic_rules
        self.dim_topic = dim_topic
        self.items = self.table(
            "items",
            struct_of(
                feed=TEXT, id=LONG, updated_at=UTC, record_no=LONG, **_GROUP_KEY_FIELDS
            ),
            ITEM_KEY,
        )
        self.report = self.table(
            "report", struct_of(feed=TEXT, **_GROUP_KEY_FIELDS, total=LONG)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*self.fields).writeStream.foreachBatch(self.merge)

    def result(self) -> DataFrame:
        return self.report.read()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Reads pre-batch table snapshots so that replays are idempotent."""
        tag = batch_tag(batch_id)
        group_cols = list(_GROUP_KEY_FIELDS)
        with scratch():
            incoming = materialize(self._place(batch), "batch")
            existing = self.items.read(
                before=tag, only=build_key_filter(incoming, ITEM_KEY_ID_FIRST)
            )
            updates = materialize(
                filter_new_or_updated(incoming, existing, keep=group_cols), "moves"
            )
            increments = updates.select("feed", *group_cols, lit(1).alias("total"))
            previous_group_cols = [f"replaced.{name}" for name in group_cols]
            decrements = updates.select(
                "feed", *previous_group_cols, lit(-1).alias("total")
            )
            totals = (
                self.report.read(before=tag)
                .unionByName(increments.unionByName(decrements).dropna(subset="topic"))
                .groupBy("feed", *group_cols)
                .agg(F.sum("total").alias("total"))
                .filter(col("total") > 0)
            )
            together(
                self.spark,
                lambda: self.items.upsert(updates, tag),
                lambda: self.report.replace(totals, tag),
            )

    def _place(self, batch: DataFrame) -> DataFrame:
        """Return the latest version of each item in the batch, with its month and topic.

        The topic is null for items that are excluded from the counts.
        """
        return (
            normalize_item_summaries(batch, *PULL_ORDER, "published_at")
            .transform(with_topic, ITEM_KEY, self.topic_rules)
            .transform(with_topic_id, self.dim_topic)
            .select(
                *ITEM_KEY,
                *PULL_ORDER,
                month_start(col("published_at")).alias("month_start"),
                when(col("topic_id").isNotNull(), col("topic")).alias("topic"),
            )
        )


class WeeklyMentions(RecordStreamJob):
    """Counts, per week, the distinct items that mention each gazetteer entity in any version."""

    fields = (*ITEM_KEY, "published_at", "summary")

    def __init__(self, spark: SparkSession, folder: str, gazetteer: DataFrame):
        super().__init__(spark, folder)
        self.gazetteer = gazetteer
        self.weeks = self.table(
            "weeks",
            struct_of(week_start=DATE, phrase=TEXT, entity_type=TEXT, items=LONG),
            key=["week_start", "phrase"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        counts = (
            stream.dropna(subset=["id", "summary", "published_at"])
            .select(
                *ITEM_KEY,
                week_start(col("published_at")).alias("week_start"),
                "summary",
            )
            .transform(fold, "summary")
            .transform(possible_names, self.gazetteer)
            .dropDuplicates([*ITEM_KEY, "week_start", "phrase"])
            .groupBy("week_start", "phrase")
            .agg(count("*").alias("items"))
            .transform(known_names, self.gazetteer)
        )
        return upsert_into(self.weeks, counts)

    def result(self) -> DataFrame:
        return self.weeks.read()
