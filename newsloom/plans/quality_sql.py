"""DuckDB SQL equivalents of the data quality checks."""

from newsloom.plans.common_sql import (
    DESCRIPTIONS,
    FACTS,
    ITEMS,
    RESOLVED_KEYS,
    build_ascii_fold_cte,
)

DUPLICATE_FACT_KEYS = f"""
WITH {FACTS}
SELECT feed, id, sum(n)::BIGINT AS copies, count(*) AS variants,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM (SELECT *, count(*) AS n FROM facts GROUP BY ALL) GROUP BY feed, id HAVING sum(n) > 1"""

ORPHAN_FACT_KEYS = f"""
WITH {FACTS},
orphans(feed, id, column_name, key_value) AS (
    SELECT feed, id, 'source_id', source_id FROM facts ANTI JOIN dim_news_source USING (source_id)
    UNION ALL SELECT feed, id, 'topic_id', topic_id FROM facts ANTI JOIN dim_topic USING (topic_id))
SELECT feed, column_name, key_value, count(*) AS row_count, count(DISTINCT id) AS items,
       min(id) AS first_id
FROM orphans GROUP BY ALL"""

UNMATCHED_TOPICS = f"""
WITH {ITEMS}, {build_ascii_fold_cte("items")}, {RESOLVED_KEYS}
SELECT feed, id, topic, rule_no FROM keyed WHERE topic_id IS NULL"""

UNMATCHED_SOURCES = f"""
WITH {ITEMS},
names AS (
    SELECT name, name AS title, name AS summary
    FROM (SELECT name FROM dim_news_source UNION SELECT news_site FROM items)),
{build_ascii_fold_cte("names")},
forms AS (SELECT name, regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS form FROM folded),
likely AS (
    SELECT form, min(source_id) AS source_id FROM forms JOIN dim_news_source USING (name)
    WHERE form <> '' GROUP BY form)
SELECT feed, news_site, count(*) AS items, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at, min(likely.source_id) AS likely_source_id
FROM items ANTI JOIN dim_news_source d ON d.name = news_site
LEFT JOIN forms ON forms.name = news_site LEFT JOIN likely USING (form)
GROUP BY feed, news_site"""

LENGTH_GUARD = f"""
WITH {ITEMS}, {build_ascii_fold_cte("items")}, {DESCRIPTIONS},
checked AS (
    SELECT feed, id, unnest(['url', 'title', 'key_words', 'entities']) AS column_name,
           unnest([255, 1024, 1024, 1024]) AS max_length,
           unnest([url, title, key_words, entities]) AS text
    FROM folded JOIN descriptions USING (row_no))
SELECT feed, id, column_name, max_length, length(text)::INT AS actual_length,
       text[:max_length] AS cut_value
FROM checked WHERE length(text) > max_length"""
