"""DuckDB SQL equivalents of the standard reports."""

from newsloom.plans.common_sql import FACTS

_MONTH = "date_trunc('month', published_at)::TIMESTAMP"
_MONTH_OF_YEAR = "month(published_at)::INT"


def _build_topic_report_sql(period_expr: str, table: str, count_alias: str) -> str:
    return f"""
    SELECT {period_expr} AS mes, name AS tema, count(*) AS {count_alias}
    FROM {table} JOIN dim_topic USING (topic_id)
    GROUP BY ALL ORDER BY mes DESC NULLS FIRST, {count_alias} DESC"""


def _build_source_report_sql(table: str, count_alias: str) -> str:
    return f"""
    SELECT name AS fuente, count(*) AS {count_alias}
    FROM {table} JOIN dim_news_source USING (source_id) GROUP BY ALL ORDER BY {count_alias} DESC"""


ARTICLES_BY_MONTH_TOPIC = _build_topic_report_sql(
    _MONTH, "fact_article", "total_articulos"
)
ARTICLES_BY_MONTH_OF_YEAR_TOPIC = _build_topic_report_sql(
    _MONTH_OF_YEAR, "fact_article", "total_articulos"
)
ARTICLES_BY_SOURCE = _build_source_report_sql("fact_article", "total_articulos")
BLOGS_BY_MONTH_TOPIC = _build_topic_report_sql(_MONTH, "fact_blog", "total_blogs")
BLOGS_BY_MONTH_OF_YEAR_TOPIC = _build_topic_report_sql(
    _MONTH_OF_YEAR, "fact_blog", "total_blogs"
)
BLOGS_BY_SOURCE = _build_source_report_sql("fact_blog", "total_blogs")
REPORTS_BY_MONTH_TOPIC = _build_topic_report_sql(
    _MONTH, "fact_report", "total_reportes"
)
REPORTS_BY_MONTH_OF_YEAR_TOPIC = _build_topic_report_sql(
    _MONTH_OF_YEAR, "fact_report", "total_reportes"
)
REPORTS_BY_SOURCE = _build_source_report_sql("fact_report", "total_reportes")

_MEASURES = "count(*), count(DISTINCT (feed, id)), count(DISTINCT source_id) FROM known"

REFRESH_DASHBOARD_ROLLUP = f"""
WITH {FACTS},
known AS (SELECT *, {_MONTH} AS month_start FROM facts JOIN dim_topic USING (topic_id)),
grains(grain, feed, month_start, topic, total, items, sources) AS (
    SELECT 'feed_month_topic', feed, month_start, name, {_MEASURES} GROUP BY feed, month_start, name
    UNION ALL SELECT 'feed_topic', feed, NULL, name, {_MEASURES} GROUP BY feed, name
    UNION ALL SELECT 'month_topic', NULL, month_start, name, {_MEASURES} GROUP BY month_start, name
    UNION ALL SELECT 'topic', NULL, NULL, name, {_MEASURES} GROUP BY name
    UNION ALL SELECT 'all', NULL, NULL, NULL, {_MEASURES})
SELECT * FROM grains WHERE total > 0"""

DATABASE_REPORTS = f"""
WITH {FACTS},
counted(feed, report, month_start, month_no, name) AS (
    SELECT feed, 'month_topic', {_MONTH}, NULL::INT, name FROM facts JOIN dim_topic USING (topic_id)
    UNION ALL SELECT feed, 'month_of_year_topic', NULL, {_MONTH_OF_YEAR}, name
    FROM facts JOIN dim_topic USING (topic_id)
    UNION ALL SELECT feed, 'source', NULL, NULL, name
    FROM facts JOIN dim_news_source USING (source_id))
SELECT *, count(*) AS total FROM counted GROUP BY ALL"""
