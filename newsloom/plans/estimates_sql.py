"""DuckDB reference SQL that computes exact results for the approximate queries."""

from newsloom.plans.common_sql import FACTS, TERMS, entries, build_ascii_fold_cte

EXACT_DISTINCT_KEYWORDS = f"""
WITH {FACTS}, {entries("facts", "key_words", "No keywords")}
SELECT topic_id, date_trunc('month', published_at)::TIMESTAMP AS month_start,
       count(*) AS keyword_uses, count(DISTINCT entry) AS distinct_keywords
FROM entries WHERE topic_id IS NOT NULL AND published_at IS NOT NULL
GROUP BY topic_id, ROLLUP (month_start)"""

EXACT_ITEMS_PER_SOURCE = """
SELECT news_site, count(*) AS deliveries, count(DISTINCT (feed, id)) AS items
FROM feed_records WHERE id IS NOT NULL GROUP BY news_site"""

EXACT_TERM_OCCURRENCES = f"""
WITH {build_ascii_fold_cte("feed_records")}, {TERMS}
SELECT term, count(*) AS occurrences FROM terms GROUP BY term"""

SORTED_TEXT_LENGTHS = """
SELECT feed, column_name, list(length(text) ORDER BY length(text)) AS lengths
FROM (SELECT feed, unnest(['title', 'url', 'summary']) AS column_name,
             unnest([title, url, summary]) AS text FROM feed_records)
WHERE text IS NOT NULL GROUP BY ALL"""
