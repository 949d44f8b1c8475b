"""DuckDB SQL equivalents of the landing zone queries."""

from newsloom.plans.common_sql import ITEMS, PAGE_OBJECTS, PAGE_RECORDS

_RANKED_ITEMS = f"""{ITEMS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY published_at DESC NULLS LAST, id) AS pos
    FROM items)"""

# Output of land_feed_pages, excluding the file names because they differ between runs.
LANDED_PAGE_CONTENTS = f"""
WITH {_RANKED_ITEMS}
SELECT feed, (pos - 1) // 500 + 1 AS page_no, count(*) AS records, arg_min(id, pos) AS first_id,
       arg_max(id, pos) AS last_id, max(published_at) AS newest, min(published_at) AS oldest
FROM placed GROUP BY ALL"""

LAND_SITE_LIST = """
SELECT row_number() OVER (ORDER BY news_site) AS pos, news_site AS name
FROM (SELECT DISTINCT news_site FROM feed_records WHERE news_site IS NOT NULL)"""

FEED_PAGE = f"""
WITH {_RANKED_ITEMS}
SELECT feed, pos, id, title, news_site, published_at FROM placed WHERE pos <= 500"""

_AUTHORS_JSON_SCHEMA = """[{"name": "VARCHAR", "socials": {"x": "VARCHAR", "youtube": "VARCHAR",
    "instagram": "VARCHAR", "linkedin": "VARCHAR", "mastodon": "VARCHAR", "bluesky": "VARCHAR"}}]"""

PARSE_FEED_PAGES = f"""
WITH {PAGE_RECORDS}
SELECT file_id, pos, feed, id, title,
       CASE WHEN json_type(object, 'authors') = 'ARRAY'
            THEN from_json(object -> 'authors', '{_AUTHORS_JSON_SCHEMA}') END AS authors,
       url, object ->> 'image_url' AS image_url, news_site, summary, published_at, updated_at,
       CASE WHEN json_type(object, 'featured') = 'BOOLEAN'
            THEN (object ->> 'featured')::BOOLEAN END AS featured,
       CASE WHEN json_type(object, 'launches') = 'ARRAY'
            THEN json_array_length(object, 'launches')::INT END AS launch_count,
       CASE WHEN json_type(object, 'events') = 'ARRAY'
            THEN json_array_length(object, 'events')::INT END AS event_count
FROM page_records"""

LANDING_PAGE_COUNTS = f"""
WITH {PAGE_OBJECTS}
SELECT file_id, feed,
       CASE WHEN elements IS NULL THEN 'broken' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END
           AS status,
       coalesce(len(elements), 0) AS records,
       sum(coalesce(len(elements), 0)) OVER (PARTITION BY feed ORDER BY landed_at, file_id)::BIGINT
           AS running_total,
       row_number() OVER (PARTITION BY feed, body ORDER BY landed_at, file_id) > 1 AS repeated_body,
       count(*) OVER (PARTITION BY file_name) > 1 AS name_clash
FROM page_arrays"""

_DECLARED_FIELDS = """[
    'id', 'title', 'authors', 'url', 'image_url', 'news_site', 'summary', 'published_at',
    'updated_at', 'featured', 'launches', 'events']"""

PAGE_SCHEMA_DRIFT = f"""
WITH {PAGE_OBJECTS},
fields AS (
    SELECT *, unnest(list_distinct(json_keys(object) || {_DECLARED_FIELDS})) AS field_name
    FROM page_objects),
typed AS (
    SELECT *, json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM fields)
SELECT feed, field_name,
       CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
           AS json_kind,
       list_contains({_DECLARED_FIELDS}, field_name) AS declared,
       count(*) AS records, min(landed_at) AS first_landed_at
FROM typed GROUP BY ALL"""

MISSED_PULL_DAYS = f"""
WITH {PAGE_OBJECTS},
calendar AS (
    SELECT feed, unnest(generate_series(
        min(landed_at)::DATE, (SELECT max(landed_at)::DATE FROM raw_pages), INTERVAL 1 DAY))::DATE
        AS day
    FROM raw_pages GROUP BY feed),
missed AS (
    SELECT c.feed, day, count(file_id) AS files,
           day - row_number() OVER (PARTITION BY c.feed ORDER BY day)::INT AS stretch
    FROM calendar c LEFT JOIN page_arrays p ON p.feed = c.feed AND p.landed_at::DATE = day
    GROUP BY c.feed, day
    HAVING count(*) FILTER (file_id IN (SELECT file_id FROM page_objects)) = 0)
SELECT feed, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       sum(files)::BIGINT AS useless_files
FROM missed GROUP BY feed, stretch"""

PRUNE_LANDED_PAGES = f"""
WITH {PAGE_RECORDS},
ranked AS (
    SELECT file_id, id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY feed, id ORDER BY updated_at DESC NULLS LAST, file_id DESC, pos DESC) AS newest
    FROM page_records)
SELECT file_id, feed, count(newest) AS records, count(*) FILTER (newest) AS newest_records,
       CASE WHEN bool_or(elements IS NULL) THEN 'set_aside'
            WHEN newest_records > 0 THEN 'kept' ELSE 'dropped' END AS outcome
FROM page_arrays LEFT JOIN ranked USING (file_id) GROUP BY file_id, feed"""
