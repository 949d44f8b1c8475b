"""Shared CTEs for the DuckDB reference queries that define the expected results.

The queries expect one view per input table. They are written for clarity, not speed, and share
no code with the Spark implementation.
"""

from __future__ import annotations

import sys
import unicodedata


def _build_ascii_mapping_sql() -> str:
    """Build (code point, ASCII form) VALUES rows for characters whose NFKD form contains ASCII."""
    rows = []
    for code_point in range(128, sys.maxunicode + 1):
        if unicodedata.decomposition(chr(code_point)):
            ascii_form = "".join(
                filter(str.isascii, unicodedata.normalize("NFKD", chr(code_point)))
            )
            if ascii_form:
                escaped = ascii_form.replace("'", "''")
                rows.append(f"({code_point}, '{escaped}')")
    return ", ".join(rows)


# DuckDB lacks NFKD normalization, so text is ASCII-folded per character with this lookup table.
ASCII_FORMS = f"ascii_forms(code, form) AS (VALUES {_build_ascii_mapping_sql()})"

DELIVERIES = """
deliveries AS (FROM feed_records QUALIFY row_number() OVER (PARTITION BY record_no) = 1)"""

ITEMS = """
items AS (
    FROM feed_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1)"""

FACTS = """
facts AS (
    SELECT 'articles' AS feed, article_id AS id, * EXCLUDE (article_id) FROM fact_article
    UNION ALL SELECT 'blogs', * FROM fact_blog
    UNION ALL SELECT 'reports', * FROM fact_report)"""

LATEST_FACTS = f"""{FACTS},
latest_facts AS (
    FROM facts QUALIFY row_number() OVER (
        PARTITION BY feed, id
        ORDER BY updated_at DESC NULLS LAST, source_id NULLS LAST, topic_id NULLS LAST,
            published_at NULLS LAST, title NULLS LAST, url NULLS LAST, key_words NULLS LAST,
            entities NULLS LAST) = 1)"""

PAGE_OBJECTS = """
page_arrays AS (
    SELECT *, CASE WHEN json_valid(body) AND starts_with(ltrim(body, E' \\t\\r\\n'), '[')
                   THEN json_extract(body, '$[*]') END AS elements
    FROM raw_pages),
page_objects AS (
    FROM (SELECT file_id, feed, landed_at, unnest(elements) AS object,
                 generate_subscripts(elements, 1)::INT AS pos FROM page_arrays)
    WHERE json_type(object) = 'OBJECT')"""


def _build_utc_timestamp_sql(field: str) -> str:
    text = f"(object ->> '{field}')"
    return f"""CASE WHEN regexp_matches({text}, '^\\d{{4}}-\\d\\d-\\d\\d') THEN
        CASE WHEN regexp_matches({text}, '[T ].*(Z|[+-][0-9:]+)$')
             THEN make_timestamp(epoch_us(TRY_CAST({text} AS TIMESTAMPTZ)))
             ELSE TRY_CAST({text} AS TIMESTAMP) END END AS {field}"""


def _text(field: str) -> str:
    return f"""CASE WHEN json_type(object, '{field}') NOT IN ('OBJECT', 'ARRAY')
                    THEN object ->> '{field}' END AS {field}"""


PAGE_RECORDS = f"""{PAGE_OBJECTS},
page_records AS (
    SELECT file_id, pos, feed, object,
           CASE WHEN json_type(object, 'id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(object ->> 'id' AS BIGINT) END AS id,
           {_text("title")}, {_text("url")}, {_text("news_site")}, {_text("summary")},
           {_build_utc_timestamp_sql("published_at")}, {_build_utc_timestamp_sql("updated_at")}
    FROM page_objects)"""

PAGE_ITEMS = f"""{PAGE_RECORDS},
page_items AS (
    FROM page_records WHERE id IS NOT NULL AND feed IN ('articles', 'blogs', 'reports')
    QUALIFY row_number() OVER (
        PARTITION BY feed, id ORDER BY updated_at DESC NULLS LAST, file_id DESC, pos DESC) = 1)"""

LISTED_SITES = """
listings AS (
    SELECT landed_at, element ->> '$' AS name
    FROM (SELECT landed_at,
                 unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.news_sites[*]') END)
                     AS element FROM info_files)
    WHERE json_type(element) = 'VARCHAR'),
listed_sites AS (SELECT DISTINCT name FROM listings WHERE length(name) <= 255)"""


def build_ascii_fold_cte(source: str) -> str:
    """Build the ``folded`` CTE: ``source`` with ASCII title and summary and a unique ``row_no``."""
    return f"""{ASCII_FORMS},
    characters AS (
        SELECT text, unnest(chars) AS c, generate_subscripts(chars, 1) AS place
        FROM (SELECT text, regexp_extract_all(text, '(?s)[[:ascii:]]+|.') AS chars
              FROM (SELECT title AS text FROM {source} UNION SELECT summary FROM {source}))),
    plain AS (
        SELECT text, string_agg(
            if(unicode(c) < 128, c, coalesce(form, '')), '' ORDER BY place) AS form
        FROM characters LEFT JOIN ascii_forms ON code = unicode(c) GROUP BY text),
    folded AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, s.* REPLACE (
            coalesce(t.form, s.title) AS title, coalesce(u.form, s.summary) AS summary)
        FROM {source} s LEFT JOIN plain t ON t.text = s.title
        LEFT JOIN plain u ON u.text = s.summary)"""


# The CTEs below depend on the ``folded`` CTE from ``build_ascii_fold_cte``.

TERMS = """
terms AS (
    FROM (SELECT row_no, unnest(regexp_extract_all(lower(summary), '[a-z0-9_]{2,}')) AS term
          FROM folded)
    WHERE term NOT IN (SELECT word FROM stop_words))"""

CAPITALISED_PHRASES = """
runs AS (
    SELECT row_no, unnest(found) AS phrase, generate_subscripts(found, 1) AS place
    FROM (SELECT row_no, regexp_extract_all(summary, '[A-Z][A-Za-z]+( [A-Z][A-Za-z]+)*') AS found
          FROM folded)),
known_runs AS (
    FROM runs JOIN gazetteer USING (phrase)
    WHERE entity_type IN ('PERSON', 'ORGANIZATION', 'GPE'))"""

DESCRIPTIONS = f"""{TERMS}, {CAPITALISED_PHRASES},
descriptions AS (
    SELECT row_no,
           coalesce(k.listed, 'No keywords') AS key_words, coalesce(k.n, 0)::INT AS keyword_count,
           coalesce(e.listed, 'No entities') AS entities, coalesce(e.n, 0)::INT AS entity_count
    FROM folded
    LEFT JOIN (SELECT row_no, string_agg(term, ', ' ORDER BY term) AS listed, count(*) AS n
               FROM (SELECT DISTINCT * FROM terms) GROUP BY row_no) k USING (row_no)
    LEFT JOIN (SELECT row_no, count(*) AS n,
                      string_agg(phrase || ' (' || entity_type || ')', ', ' ORDER BY place)
                          AS listed
               FROM known_runs GROUP BY row_no) e USING (row_no))"""

CLASSIFIED = """
classified AS (
    SELECT f.*, coalesce(r.topic, 'Others') AS topic
    FROM (SELECT *, (SELECT min(rule_no) FROM topic_rules WHERE contains(lower(summary), term))
              AS rule_no FROM folded) f
    LEFT JOIN topic_rules r USING (rule_no))"""

RESOLVED_KEYS = f"""{CLASSIFIED},
keyed AS (
    SELECT *, (SELECT min(topic_id) FROM dim_topic WHERE name = topic) AS topic_id,
           (SELECT min(source_id) FROM dim_news_source WHERE name = news_site) AS source_id
    FROM classified)"""

FACT_ROWS = f"""{RESOLVED_KEYS}, {DESCRIPTIONS},
fact_rows AS (
    SELECT * REPLACE (title[:1024] AS title, url[:255] AS url, key_words[:1024] AS key_words,
                      entities[:1024] AS entities)
    FROM keyed JOIN descriptions USING (row_no)
    WHERE id IS NOT NULL AND topic_id IS NOT NULL AND source_id IS NOT NULL)"""


def entries(source: str, column: str, placeholder: str) -> str:
    """Build the ``entries`` CTE, which explodes a comma-separated column into ``entry`` rows."""
    return f"""
    entries AS (
        FROM (SELECT *, trim(unnest(string_split({column}, ',')), ' ') AS entry FROM {source})
        WHERE entry NOT IN ('', '{placeholder}'))"""


def build_page_rank_cte(iterations: int = 20) -> str:
    """Build PageRank ``scores`` (node, score) from ``nodes`` (node) and ``edges`` (src, dst, weight)."""
    n = "(SELECT count(*) FROM nodes)"
    ctes = [
        "shares AS MATERIALIZED ("
        "SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM edges)",
        f"step0 AS MATERIALIZED (SELECT node, 1 / {n} AS score FROM nodes)",
    ]
    for i in range(iterations):
        ctes.append(f"""step{i + 1} AS MATERIALIZED (
            SELECT node, 0.15 / {n} + 0.85 * (coalesce(arriving, 0) + (
                SELECT coalesce(sum(score), 0) FROM step{i}
                WHERE node NOT IN (SELECT src FROM shares)) / {n}) AS score
            FROM nodes LEFT JOIN (
                SELECT dst AS node, sum(score * share) AS arriving
                FROM shares JOIN step{i} ON src = node GROUP BY dst) USING (node))""")
    return ",\n".join([*ctes, f"scores AS (FROM step{iterations})"])
