"""DuckDB SQL for the expected results of the setup, maintenance and export jobs."""

from newsloom.plans.common_sql import (
    FACTS,
    ITEMS,
    RESOLVED_KEYS,
    LATEST_FACTS,
    build_ascii_fold_cte,
)

CREATE_STAR_SCHEMA = f"""
WITH {FACTS},
topics AS (
    SELECT topic_id AS id, coalesce(length(rtrim(name, ' ')) > 255, false) AS bad FROM dim_topic),
sources AS (
    SELECT source_id AS id, coalesce(length(rtrim(name, ' ')) > 255, false) AS bad
    FROM dim_news_source),
checked(table_name, id, bad) AS (
    SELECT 'dim_topic', * FROM topics
    UNION ALL SELECT 'dim_news_source', * FROM sources
    UNION ALL SELECT 'fact_' || rtrim(feed, 's'), id, coalesce(
        (source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM sources WHERE NOT bad))
        OR (topic_id IS NOT NULL AND topic_id NOT IN (SELECT id FROM topics WHERE NOT bad))
        OR length(rtrim(url, ' ')) > 255 OR length(rtrim(title, ' ')) > 1024
        OR length(rtrim(key_words, ' ')) > 1024 OR length(rtrim(entities, ' ')) > 1024, false)
    FROM facts),
names(table_name) AS (
    VALUES ('dim_topic'), ('dim_news_source'), ('fact_article'), ('fact_blog'), ('fact_report'))
SELECT table_name, count(id) AS rows_read, count(id) FILTER (bad) AS rows_rejected,
       count(id) FILTER (NOT bad) - count(DISTINCT id) FILTER (NOT bad) AS rows_duplicate,
       count(DISTINCT id) FILTER (NOT bad) AS rows_stored
FROM names LEFT JOIN checked USING (table_name) GROUP BY table_name"""

COMPACT_FACT_TABLES = f"""
WITH {LATEST_FACTS}
SELECT * REPLACE (rtrim(title, ' ') AS title, rtrim(key_words, ' ') AS key_words,
                  rtrim(entities, ' ') AS entities)
FROM latest_facts"""

RECLASSIFY_FACTS = f"""
WITH {FACTS}, {ITEMS}, {build_ascii_fold_cte("items")}, {RESOLVED_KEYS}
SELECT feed, f.topic_id AS old_topic_id, coalesce(k.topic_id, f.topic_id) AS new_topic_id,
       count(*) AS row_count
FROM facts f LEFT JOIN keyed k USING (feed, id) GROUP BY ALL"""

MERGE_DUPLICATE_SOURCES = f"""
WITH {FACTS},
sources AS (
    SELECT source_id, name,
           CASE WHEN name IS NULL THEN source_id ELSE min(source_id) OVER (PARTITION BY name) END
               AS kept_id,
           (SELECT count(*) FROM facts WHERE facts.source_id = d.source_id) AS rows_before
    FROM dim_news_source d)
SELECT *, CASE WHEN source_id = kept_id THEN sum(rows_before) OVER (PARTITION BY kept_id)
               ELSE 0 END::BIGINT AS rows_after
FROM sources"""

DATABASE_FACT_APPEND = f"""
WITH {LATEST_FACTS}
SELECT * REPLACE (rtrim(title[:1024], ' ') AS title, rtrim(url[:255], ' ') AS url,
                  rtrim(key_words[:1024], ' ') AS key_words,
                  rtrim(entities[:1024], ' ') AS entities)
FROM latest_facts SEMI JOIN dim_topic USING (topic_id)
SEMI JOIN dim_news_source USING (source_id)"""
