"""Read and write web pages as WARC files with deduplicated payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    sha1,
    when,
)

from newsloom.llm.documents import text_or_empty, exclude_keys
from newsloom.llm.warc_source import WarcSource
from newsloom.operators.joins import lookup
from newsloom.sources.files import Location
from newsloom.sources.workspace import materialize

# Below this size, a revisit record takes about as much space as the payload it replaces.
MIN_REVISIT_BYTES = 1_000

PAGE_ID_HEADER = "WARC-Page-ID"

_PROFILE_HEADER = "WARC-Profile"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def read_warc(
    spark: SparkSession, path: str, where: Column | None = None, **options: object
) -> DataFrame:
    """Read the records at or under ``path`` that match ``where``; see ``warc_source`` for options.

    Header predicates in ``where`` are pushed down to the scan. Pushdown is blocked for later
    filters, so the result is safe to reuse across queries.
    """
    _register(spark)
    records = spark.read.load(Location(spark, path).uri, WarcSource.name(), **options)
    records = records if where is None else records.filter(where)
    return records.filter(monotonically_increasing_id() >= 0)


def archive_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Append one record per (page_id, url, html) row to ``folder``, with the current timestamp.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response and the rest as revisits that refer to it. Duplicate detection
    shuffles only digests, not payloads.

    Null html becomes an empty payload, and long html is never truncated. A null url becomes
    ``about:blank``. Duplicate rows produce duplicate records. A page with a null id is written as a
    response with no id header. Empty input produces an empty archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        sha1(payload).alias("sha1"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    digests = materialize(captures.drop("payload"), "captures")
    candidates = digests.filter(col("size") >= min_revisit_bytes)
    originals = candidates.groupBy("sha1").agg(F.max("page_id").alias("original"))
    revisits = lookup(candidates, originals, "sha1").filter(
        col("page_id") < col("original")
    )
    revisits = materialize(revisits, "revisits")
    join_key = concat_ws("/", "sha1", "page_id")
    responses = exclude_keys(captures, join_key, revisits.select(join_key.alias("key")))

    is_revisit = col("original").isNotNull()
    records = responses.unionByName(revisits, allowMissingColumns=True).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", date).alias("record_id"),
        lit(date).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, _record_id("original", date)).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("warc_profile"),
        concat(lit("sha1:"), "sha1").alias("payload_digest"),
        col("page_id").alias("warc_page_id"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEADERS), "size").alias("http_headers"),
        "payload",
    )
    _register(spark)
    writer = records.write.format(WarcSource.name()).option(
        "fields", f"{PAGE_ID_HEADER},{_PROFILE_HEADER}"
    )
    writer.mode("append").save(Location(spark, folder).uri)


def describe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page id and resolved payload metadata of each record ``archive_pages`` wrote.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``
    and, for revisits, ``refers_to`` (the original page id). Sizes and digests are computed from the
    stored bytes; a revisit inherits them from the response its header references.
    """
    page_id = col("warc_page_id").cast("long").alias("page_id")
    record_type = col("record_type")
    responses = read_warc(
        spark, folder, record_type == "response", fields=PAGE_ID_HEADER
    ).select(
        page_id,
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        record_type,
        "record_id",
    )
    responses = materialize(responses, "responses")
    revisits = read_warc(
        spark, folder, record_type == "revisit", fields=PAGE_ID_HEADER, payloads=False
    ).select(page_id, record_type, col("refers_to").alias("record_id"))
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup(revisits, originals, "record_id")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retries match."""
    digest = md5(concat_ws("/", lit(date), "sha1", page_id_col))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
