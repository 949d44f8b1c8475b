"""DuckDB SQL equivalents of the trend queries."""

from newsloom.plans.common_sql import FACTS, LATEST_FACTS, entries, build_page_rank_cte

_MONTH = "date_trunc('month', published_at)::TIMESTAMP AS month_start"

_VOLUMES = f"""{FACTS},
volumes AS (
    SELECT topic_id, {_MONTH}, count(DISTINCT (feed, id)) AS items
    FROM facts JOIN dim_topic USING (topic_id) WHERE published_at IS NOT NULL GROUP BY ALL)"""


def _build_lagged_volume_sql(lag_months: int) -> str:
    return f"""coalesce((SELECT items FROM volumes v WHERE v.topic_id = g.topic_id
        AND v.month_start = g.month_start - INTERVAL {lag_months} MONTH), 0)"""


TOPIC_SHARE_TREND = f"""
WITH {_VOLUMES},
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT month_start) FROM volumes)) AS month_start
    FROM dim_topic),
filled AS (
    SELECT *, {_build_lagged_volume_sql(0)} AS items, {_build_lagged_volume_sql(1)} AS items_month_before,
           {_build_lagged_volume_sql(12)} AS items_year_before
    FROM grid g)
SELECT month_start, topic_id, name AS topic, items,
       items / sum(items) OVER (PARTITION BY month_start) AS share,
       items_month_before, items_year_before, items / nullif(items_month_before, 0) - 1 AS growth
FROM filled"""

FORECAST_TOPIC_VOLUME = f"""
WITH {_VOLUMES},
grid AS (
    SELECT *, (SELECT max(month_start) FROM volumes) + to_months(t::INT) AS month_start
    FROM (SELECT topic_id, unnest(range(-35, 13)) AS t FROM dim_topic)),
history AS (SELECT *, month(month_start) AS season, {_build_lagged_volume_sql(0)} AS y FROM grid g WHERE t <= 0),
means AS (SELECT topic_id, season, avg(t) AS mean_t, avg(y) AS mean_y FROM history GROUP BY ALL),
slopes AS (
    SELECT topic_id, regr_slope(y - mean_y, t - mean_t) AS slope
    FROM history JOIN means USING (topic_id, season) GROUP BY topic_id)
SELECT g.topic_id, month_start, round(mean_y + slope * (t - mean_t), 4) AS forecast
FROM grid g JOIN slopes USING (topic_id)
JOIN means m ON m.topic_id = g.topic_id AND season = month(month_start) WHERE t > 0"""

TOP_SOURCES_PER_TOPIC = f"""
WITH {FACTS},
counts AS (
    SELECT topic_id, t.name AS topic, s.name AS source_name, count(DISTINCT (feed, id)) AS items
    FROM facts JOIN dim_topic t USING (topic_id) JOIN dim_news_source s USING (source_id)
    WHERE s.name IS NOT NULL GROUP BY ALL)
SELECT topic_id,
       row_number() OVER (PARTITION BY topic_id ORDER BY items DESC, source_name)::INT AS rank_no,
       topic, source_name, items, items / sum(items) OVER (PARTITION BY topic_id) AS share
FROM counts QUALIFY rank_no <= 5"""

DISTINCTIVE_TOPIC_KEYWORDS = f"""
WITH {LATEST_FACTS},
known AS (FROM latest_facts SEMI JOIN dim_topic USING (topic_id)),
{entries("known", "key_words", "No keywords")},
counts AS (
    SELECT topic_id, entry AS keyword, count(DISTINCT (feed, id)) AS items
    FROM entries GROUP BY ALL),
fractions AS (
    SELECT *, items / (SELECT count(*) FROM known WHERE known.topic_id = counts.topic_id) AS p,
           sum(items) OVER (PARTITION BY keyword) / (SELECT count(*) FROM known) AS q
    FROM counts)
SELECT topic_id,
       row_number() OVER (PARTITION BY topic_id ORDER BY round(p * ln(p / q), 9) DESC, keyword)::INT
           AS rank_no,
       keyword, items, p * ln(p / q) AS score
FROM fractions QUALIFY rank_no <= 20"""

TRENDING_KEYWORDS = f"""
WITH {FACTS}, {entries("facts", "key_words", "No keywords")},
counts AS (
    SELECT {_MONTH}, entry AS keyword, count(DISTINCT (feed, id)) AS items
    FROM entries WHERE published_at IS NOT NULL GROUP BY ALL),
rises AS (
    SELECT c.*, coalesce(b.items, 0) AS items_before, (c.items + 1) / (items_before + 1) AS rise
    FROM counts c LEFT JOIN counts b
    ON b.keyword = c.keyword AND b.month_start = c.month_start - INTERVAL 1 MONTH)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY rise DESC, items DESC, keyword)::INT
           AS rank_no,
       keyword, items, items_before, rise
FROM rises WHERE items >= 3 AND rise > 1 QUALIFY rank_no <= 10"""

_ENTITIES = f"{FACTS}, {entries('facts', 'entities', 'No entities')}"

TOP_ENTITIES_BY_MONTH = f"""
WITH {_ENTITIES},
counts AS (
    SELECT {_MONTH}, entity_type, left(entry, -length(entity_type) - 3) AS name,
           count(DISTINCT (feed, id)) AS items
    FROM entries JOIN (VALUES ('PERSON'), ('ORGANIZATION'), ('GPE')) types(entity_type)
    ON ends_with(entry, ' (' || entity_type || ')') WHERE published_at IS NOT NULL GROUP BY ALL)
SELECT month_start, entity_type,
       row_number() OVER (PARTITION BY month_start, entity_type ORDER BY items DESC, name)::INT
           AS rank_no,
       name, items
FROM counts QUALIFY rank_no <= 10"""

_COOCCURRENCES = f"""{_ENTITIES},
held AS MATERIALIZED (SELECT DISTINCT feed, id, entry FROM entries),
edges AS MATERIALIZED (
    SELECT a.entry AS src, b.entry AS dst, count(*) AS weight
    FROM held a JOIN held b USING (feed, id) WHERE a.entry <> b.entry GROUP BY ALL)"""

ENTITY_COOCCURRENCE = f"""
WITH {_COOCCURRENCES},
holders AS (SELECT entry, count(*) AS n FROM held GROUP BY entry)
SELECT src AS entity_a, dst AS entity_b, weight AS items_both, a.n AS items_a, b.n AS items_b,
       weight * (SELECT count(DISTINCT (feed, id)) FROM facts) / (a.n * b.n) AS lift
FROM edges JOIN holders a ON a.entry = src JOIN holders b ON b.entry = dst
WHERE src < dst AND weight >= 2"""

ENTITY_RANK = f"""
WITH {_COOCCURRENCES},
nodes AS MATERIALIZED (SELECT src AS node, count(*) AS neighbours FROM edges GROUP BY src),
{build_page_rank_cte()}
SELECT node AS entity, neighbours, score FROM nodes JOIN scores USING (node)"""
