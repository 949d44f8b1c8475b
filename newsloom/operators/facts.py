"""Transform raw records into fact rows: deduplicate, classify, resolve dimension keys and enrich.

Invalid rows are tagged with a ``reason`` rather than dropped, so a single pass over the input
produces both the fact rows and the quarantine rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, struct, when

from newsloom.functions.json_values import serialize_json
from newsloom.functions.text import join_list
from newsloom.operators.constraints import LengthPolicy
from newsloom.operators.dimensions import with_source_id, with_topic_id
from newsloom.operators.entities import with_entities
from newsloom.operators.folding import fold
from newsloom.operators.keywords import with_keywords
from newsloom.operators.topics import with_topic
from newsloom.operators.versions import newest
from newsloom.schemas import NO_ENTITIES, NO_KEYWORDS, Feed
from newsloom.sources.warehouse import QUARANTINE_SCHEMA, Tables

# Record fields used to build a fact row.
FACT_FIELDS = (
    "id",
    "title",
    "url",
    "news_site",
    "summary",
    "published_at",
    "updated_at",
)

UNREADABLE_FILE = "unreadable_file"
NO_ID = "no_id"
UNKNOWN_TOPIC = "unknown_topic"
UNKNOWN_SOURCE = "unknown_source"

# A transform that adds a ``names`` array, given rows with an ASCII-folded summary and a unique key.
NameFinder = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class LoadSettings:
    """Load settings for topic classification, enrichment and handling of overlong strings.

    ``audit`` is called with each feed's written rows before publishing, and can raise to abort it.
    """

    topic_rules: DataFrame
    stop_words: DataFrame
    find_names: NameFinder
    length_policy: LengthPolicy = LengthPolicy.CUT
    audit: Callable[[Feed, DataFrame], None] | None = None

    @classmethod
    def read(
        cls, tables: Tables, length_policy: LengthPolicy = LengthPolicy.CUT
    ) -> LoadSettings:
        """Build settings from the topic_rules, stop_words and gazetteer tables."""
        gazetteer_matcher = partial(with_entities, gazetteer=tables.read("gazetteer"))
        rules = tables.read("topic_rules")
        stop_words = tables.read("stop_words")
        return cls(rules, stop_words, gazetteer_matcher, length_policy)


def item_key() -> Column:
    """Combine id and feed into the key column ``item``, which is null if id is null."""
    return concat("id", lit(" "), "feed").alias("item")


def deduplicate_deliveries(
    records: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per item, plus each record with a null id, keyed by ``item``.

    ``arrival_columns`` identify a delivery and break ties on updated_at. They also form the key of
    rows with a null id, which spreads those rows across partitions and avoids null-key skew.
    """
    fallback_key = concat_ws(" ", lit("-"), *arrival_columns, "feed")
    keyed = records.withColumn("item", coalesce(item_key(), fallback_key))
    return newest(keyed, ["item"], ["updated_at", *arrival_columns], records.columns)


def resolve_keys(
    records: DataFrame, key: Sequence[str], topic_rules: DataFrame, dimensions: Tables
) -> DataFrame:
    """Fold title and summary to ASCII, and add topic_id, source_id and a rejection ``reason``.

    Rejected rows also get ``content``: the original record as JSON, or the unreadable file's body.
    """
    if "unreadable_body" not in records.columns:
        records = records.withColumn("unreadable_body", lit(None).cast("string"))
    reason = (
        when(col("unreadable_body").isNotNull(), UNREADABLE_FILE)
        .when(col("id").isNull(), NO_ID)
        .when(col("topic_id").isNull(), UNKNOWN_TOPIC)
        .when(col("source_id").isNull(), UNKNOWN_SOURCE)
    )
    content = coalesce("unreadable_body", serialize_json(col("delivered")))
    return (
        records.withColumn("delivered", struct(*FACT_FIELDS))
        .transform(fold, "title", "summary")
        .transform(with_topic, key, topic_rules)
        .transform(with_topic_id, dimensions.read("dim_topic"))
        .transform(with_source_id, dimensions.read("dim_news_source"))
        .withColumns({"reason": reason, "content": when(reason.isNotNull(), content)})
        .drop("delivered", "unreadable_body", "rule_no", "topic", "news_site")
    )


def describe(rows: DataFrame, key: Sequence[str], settings: LoadSettings) -> DataFrame:
    """Extract ``key_words`` and ``entities``, then drop the folded summary, which facts omit."""
    return (
        rows.transform(settings.find_names, key)
        .transform(with_keywords, key, settings.stop_words)
        .withColumns(
            {
                "key_words": join_list(col("keywords"), NO_KEYWORDS),
                "entities": join_list(col("names"), NO_ENTITIES),
            }
        )
        .drop("summary", "keywords", "names")
    )


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason and can be stored as facts."""
    return rows.filter(col("reason").isNull())


def get_rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason, conformed to the quarantine schema."""
    missing_fields = [
        field for field in QUARANTINE_SCHEMA if field.name not in rows.columns
    ]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return (
        rows.filter(col("reason").isNotNull())
        .withColumns(null_columns)
        .select(*QUARANTINE_SCHEMA.names)
    )


def get_unreadable_files(entries: DataFrame) -> DataFrame:
    """Return the rows with an ``unreadable_body``, conformed to the quarantine schema."""
    unreadable_files = entries.filter(col("unreadable_body").isNotNull())
    return get_rejected_rows(
        unreadable_files.withColumns(
            {"reason": lit(UNREADABLE_FILE), "content": col("unreadable_body")}
        )
    )
