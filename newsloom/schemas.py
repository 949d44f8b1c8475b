"""Schemas for feed records, warehouse tables and settings tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
UTC = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType with the given nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Items need a composite key because an id is only unique within its feed.
ITEM_KEY = ("feed", "id")

# The same key, for grouping and windows. Spark sorts faster with a high-cardinality column first.
ITEM_KEY_ID_FIRST = ("id", "feed")

SOCIAL_NETWORKS = ("x", "youtube", "instagram", "linkedin", "mastodon", "bluesky")

AUTHOR_SCHEMA = struct_of(
    name=TEXT, socials=struct_of(**dict.fromkeys(SOCIAL_NETWORKS, TEXT))
)

RECORD_SCHEMA = struct_of(
    id=LONG,
    title=TEXT,
    authors=ArrayType(AUTHOR_SCHEMA),
    url=TEXT,
    image_url=TEXT,
    news_site=TEXT,
    summary=TEXT,
    published_at=UTC,
    updated_at=UTC,
    featured=BOOLEAN,
    launches=ArrayType(struct_of(launch_id=TEXT, provider=TEXT)),
    events=ArrayType(struct_of(event_id=LONG, provider=TEXT)),
)

PULLED_RECORD_SCHEMA = StructType(
    [*struct_of(record_no=LONG, feed=TEXT, pulled_at=UTC), *RECORD_SCHEMA]
)

SITE_LIST_SCHEMA = struct_of(version=TEXT, news_sites=ArrayType(TEXT))

DIM_NEWS_SOURCE_SCHEMA = struct_of(source_id=LONG, name=TEXT)
DIM_TOPIC_SCHEMA = struct_of(topic_id=LONG, name=TEXT)

# The columns that follow the id in every fact table.
FACT_BODY_SCHEMA = struct_of(
    source_id=LONG,
    topic_id=LONG,
    published_at=UTC,
    title=TEXT,
    url=TEXT,
    updated_at=UTC,
    key_words=TEXT,
    entities=TEXT,
)

# Maximum column lengths, in characters.
MAX_NAME_LENGTH = 255
FACT_MAX_LENGTHS = {"title": 1024, "url": 255, "key_words": 1024, "entities": 1024}

# Default values for fact rows whose summary has no keywords, entities or matching topic.
NO_KEYWORDS = "No keywords"
NO_ENTITIES = "No entities"
DEFAULT_TOPIC = "Others"

# Named entity types stored in fact rows: people, organisations and geopolitical entities.
ENTITY_TYPES = ("PERSON", "ORGANIZATION", "GPE")


@dataclass(frozen=True)
class Feed:
    """Feed metadata: its name, fact table, id column and the count column used in reports."""

    name: str
    fact_table: str
    id_column: str
    total_column: str

    @property
    def fact_schema(self) -> StructType:
        return StructType([StructField(self.id_column, LONG), *FACT_BODY_SCHEMA])


ARTICLES = Feed("articles", "fact_article", "article_id", "total_articulos")
BLOGS = Feed("blogs", "fact_blog", "blog_id", "total_blogs")
REPORTS = Feed("reports", "fact_report", "report_id", "total_reportes")
FEEDS = (ARTICLES, BLOGS, REPORTS)

DIMENSIONS = ("dim_topic", "dim_news_source")

STAR_TABLE_SCHEMAS = {
    "dim_topic": DIM_TOPIC_SCHEMA,
    "dim_news_source": DIM_NEWS_SOURCE_SCHEMA,
    **{feed.fact_table: feed.fact_schema for feed in FEEDS},
}

INPUT_TABLE_SCHEMAS = {
    **STAR_TABLE_SCHEMAS,
    "feed_records": PULLED_RECORD_SCHEMA,
    "raw_pages": struct_of(
        file_id=LONG, feed=TEXT, file_name=TEXT, landed_at=UTC, body=TEXT
    ),
    "info_files": struct_of(file_id=LONG, file_name=TEXT, landed_at=UTC, body=TEXT),
    "topic_rules": struct_of(rule_no=LONG, term=TEXT, topic=TEXT),
    "stop_words": struct_of(word=TEXT),
    "gazetteer": struct_of(phrase=TEXT, entity_type=TEXT),
    "tagged_sentences": struct_of(
        sentence_id=LONG, tokens=ArrayType(struct_of(word=TEXT, tag=TEXT))
    ),
}
