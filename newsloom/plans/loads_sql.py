"""DuckDB SQL for the expected results of the warehouse loads."""

from newsloom.plans.common_sql import (
    FACT_ROWS,
    FACTS,
    ITEMS,
    RESOLVED_KEYS,
    LATEST_FACTS,
    LISTED_SITES,
    PAGE_ITEMS,
    build_ascii_fold_cte,
)

LOAD_NEWS_SOURCES = f"""
WITH {LISTED_SITES}
SELECT source_id, name, false AS is_new FROM dim_news_source
UNION ALL
SELECT (SELECT coalesce(max(source_id), 0) FROM dim_news_source)
           + row_number() OVER (ORDER BY name),
       name, true
FROM listed_sites ANTI JOIN dim_news_source USING (name)"""


def _build_fact_load_sql(feed: str, id_column: str) -> str:
    return f"""
    WITH {PAGE_ITEMS}, {build_ascii_fold_cte("page_items")}, {FACT_ROWS}
    SELECT id AS {id_column}, source_id, topic_id, published_at, title, url, updated_at, key_words,
           entities
    FROM fact_rows WHERE feed = '{feed}'"""


LOAD_FACT_ARTICLE = _build_fact_load_sql("articles", "article_id")
LOAD_FACT_BLOG = _build_fact_load_sql("blogs", "blog_id")
LOAD_FACT_REPORT = _build_fact_load_sql("reports", "report_id")

# The items that a daily run loads into an empty warehouse.
DAILY_ITEMS = f"""
WITH {LISTED_SITES}, {PAGE_ITEMS}, {build_ascii_fold_cte("page_items")}, {RESOLVED_KEYS}
SELECT feed, id, news_site AS source_name, topic, published_at, updated_at
FROM keyed
WHERE topic_id IS NOT NULL AND (source_id IS NOT NULL OR news_site IN (FROM listed_sites))"""

DAILY_RUN = f"""
SELECT feed, date_trunc('month', published_at)::TIMESTAMP AS month_start, topic, source_name,
       count(*) AS total
FROM ({DAILY_ITEMS}) GROUP BY ALL"""

# A resumed run loads the same items as an uninterrupted run.
DAILY_RUN_RESUME = DAILY_ITEMS

_INCOMING = f"""{ITEMS}, {build_ascii_fold_cte("items")}, {RESOLVED_KEYS},
incoming AS (
    FROM keyed
    WHERE feed IN ('articles', 'blogs', 'reports')
      AND topic_id IS NOT NULL AND source_id IS NOT NULL)"""

APPEND_NEW_FACTS = f"""
WITH {FACTS}, {_INCOMING}
SELECT feed, id, source_id, topic_id, title[:1024] AS title, published_at, updated_at
FROM incoming ANTI JOIN facts USING (feed, id)"""

UPSERT_FACTS = f"""
WITH {LATEST_FACTS}, {_INCOMING},
changes AS (
    SELECT i.*, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM incoming i LEFT JOIN latest_facts s ON s.feed = i.feed AND s.id = i.id
    WHERE s.id IS NULL OR i.updated_at > coalesce(s.updated_at, '-infinity'))
SELECT feed, id, outcome, source_id, topic_id, published_at, updated_at FROM changes
UNION ALL
SELECT feed, id, 'kept', source_id, topic_id, published_at, updated_at
FROM latest_facts ANTI JOIN changes USING (feed, id)"""

LOAD_RECONCILIATION = f"""
WITH {ITEMS}, {build_ascii_fold_cte("items")}, {RESOLVED_KEYS},
copies AS (SELECT *, row_number() OVER (PARTITION BY record_no) AS copy_no FROM feed_records)
SELECT c.feed, date_trunc('month', c.pulled_at)::TIMESTAMP AS pull_month,
       CASE WHEN copy_no > 1 THEN 'repeat' WHEN c.id IS NULL THEN 'no_id'
            WHEN k.id IS NULL THEN 'superseded' WHEN topic_id IS NULL THEN 'unknown_topic'
            WHEN source_id IS NULL THEN 'unknown_source' ELSE 'loaded' END AS outcome,
       count(*) AS row_count
FROM copies c LEFT JOIN keyed k USING (record_no) GROUP BY ALL"""

RELEASE_QUARANTINED_ITEMS = f"""
SELECT feed, id, source_name, topic, published_at, updated_at
FROM ({DAILY_ITEMS}) ANTI JOIN dim_news_source ON name = source_name"""
