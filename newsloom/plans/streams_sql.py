"""DuckDB SQL for the expected results of the streaming jobs once all input is processed."""

from newsloom.plans.common_sql import (
    DELIVERIES,
    FACT_ROWS,
    ITEMS,
    RESOLVED_KEYS,
    PAGE_RECORDS,
    CAPITALISED_PHRASES,
    build_ascii_fold_cte,
)

INCREMENTAL_PAGE_INTAKE = f"""
WITH {PAGE_RECORDS}
SELECT file_id, pos, feed, id, news_site, published_at, updated_at FROM page_records"""

STREAM_FACT_UPSERT = f"""
WITH {DELIVERIES}, {build_ascii_fold_cte("deliveries")}, {FACT_ROWS}
SELECT feed, id, source_id, topic_id, published_at, title, url, updated_at, key_words, entities
FROM fact_rows
QUALIFY row_number() OVER (
    PARTITION BY feed, id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1"""

STREAM_MONTH_TOPIC_COUNTS = f"""
WITH {ITEMS}, {build_ascii_fold_cte("items")}, {RESOLVED_KEYS}
SELECT feed, date_trunc('month', published_at)::TIMESTAMP AS month_start, topic, count(*) AS total
FROM keyed WHERE topic_id IS NOT NULL GROUP BY ALL"""

# Lists all deliveries of each version, since stream_distinct_versions may emit any one of them.
VERSION_DELIVERIES = """
SELECT feed, id, updated_at, list(record_no) AS record_nos
FROM feed_records WHERE id IS NOT NULL GROUP BY ALL"""

# Output of stream_register_sources, excluding the new keys because they depend on arrival order.
SITE_ACTIVITY = """
SELECT news_site AS name, min(source_id) AS source_id, count(source_id) = 0 AS is_new,
       count(DISTINCT record_no) AS records, min(pulled_at) AS first_pulled_at
FROM feed_records LEFT JOIN dim_news_source ON name = news_site
WHERE news_site IS NOT NULL GROUP BY news_site"""

STREAM_DAILY_INTAKE = f"""
WITH {DELIVERIES}
SELECT feed, published_at::DATE AS published_day,
       count(*) FILTER (pulled_at <= published_at + INTERVAL 48 HOUR) AS on_time,
       count(*) FILTER (pulled_at > published_at + INTERVAL 48 HOUR) AS late,
       max(pulled_at) AS last_pulled_at
FROM deliveries WHERE published_at IS NOT NULL GROUP BY ALL"""

STREAM_ENTITY_MENTIONS = f"""
WITH {DELIVERIES}, {build_ascii_fold_cte("deliveries")}, {CAPITALISED_PHRASES}
SELECT date_trunc('week', published_at)::DATE AS week_start, phrase, entity_type,
       count(DISTINCT (feed, id)) AS items
FROM known_runs JOIN folded USING (row_no)
WHERE id IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL"""
