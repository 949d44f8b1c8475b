"""DuckDB SQL equivalents of the queries on ingested items."""

from newsloom.plans.common_sql import (
    ITEMS,
    LISTED_SITES,
    build_ascii_fold_cte,
    build_page_rank_cte,
)

LATEST_ITEM_VERSIONS = f"""
WITH {ITEMS}
SELECT feed, id, record_no, title, url, news_site, summary, published_at, updated_at, deliveries,
       first_pulled_at
FROM items JOIN (SELECT feed, id, count(DISTINCT record_no) AS deliveries,
                        min(pulled_at) AS first_pulled_at
                 FROM feed_records GROUP BY ALL) USING (feed, id)"""

ITEM_REVISION_HISTORY = """
WITH versions AS (
    SELECT *, min(pulled_at) OVER (PARTITION BY feed, id, updated_at) AS first_pulled_at
    FROM feed_records WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id, updated_at ORDER BY record_no DESC) = 1)
SELECT feed, id, (row_number() OVER item)::INT AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER item AS valid_to, record_no, first_pulled_at,
       title IS DISTINCT FROM lag(title, 1, title) OVER item AS title_changed,
       summary IS DISTINCT FROM lag(summary, 1, summary) OVER item AS summary_changed
FROM versions WINDOW item AS (PARTITION BY feed, id ORDER BY updated_at)"""

_HEADLINE_PUBLICATIONS = f"""{ITEMS}, {build_ascii_fold_cte("items")},
headline_runs AS MATERIALIZED (
    SELECT regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS headline, news_site,
           min(published_at) AS ran_at
    FROM folded WHERE headline <> '' AND news_site IS NOT NULL AND published_at IS NOT NULL
    GROUP BY ALL)"""

SOURCE_FIRST_TO_PUBLISH = f"""
WITH {_HEADLINE_PUBLICATIONS},
lags AS (
    SELECT news_site,
           epoch_us(ran_at) - epoch_us(min(ran_at) OVER (PARTITION BY headline)) AS micros
    FROM headline_runs QUALIFY count(*) OVER (PARTITION BY headline) > 1)
SELECT news_site, count(*) FILTER (micros = 0) AS led, count(*) FILTER (micros > 0) AS followed,
       avg(micros) FILTER (micros > 0) / 3600e6 AS mean_lag_hours
FROM lags GROUP BY news_site"""

SOURCE_INFLUENCE_RANK = f"""
WITH {_HEADLINE_PUBLICATIONS},
nodes AS MATERIALIZED (SELECT DISTINCT news_site AS node FROM headline_runs),
edges AS (
    SELECT src, dst, count(*) AS weight
    FROM (SELECT news_site AS src,
                 first(news_site) OVER (PARTITION BY headline ORDER BY ran_at, news_site) AS dst
          FROM headline_runs)
    WHERE src <> dst GROUP BY ALL),
{build_page_rank_cte()}
SELECT node AS news_site, score FROM scores"""

SOURCE_FEED_HEALTH = rf"""
WITH {ITEMS},
dated AS (
    SELECT news_site, summary, first_pull, nullif(published_at, TIMESTAMP '1970-01-01') AS dated_at
    FROM items JOIN (SELECT feed, id, min(pulled_at) AS first_pull FROM feed_records GROUP BY ALL)
    USING (feed, id)),
gaps AS (
    SELECT *, epoch_us(dated_at)
              - epoch_us(lag(dated_at) OVER (PARTITION BY news_site ORDER BY dated_at))
        AS micros FROM dated)
SELECT news_site, count(*) AS items,
       count(*) FILTER (summary IS NULL OR regexp_full_match(summary, '[ \t\r\n]*'))
           AS blank_summaries,
       count(*) - count(dated_at) AS undated,
       count(*) FILTER (first_pull > dated_at + INTERVAL 48 HOUR) AS late_items,
       max(dated_at) AS last_published_at, max(micros) / 3600e6 AS longest_gap_hours
FROM gaps GROUP BY news_site"""

_LATEST_SOCIAL_ACCOUNTS = ", ".join(
    f"first(socials.{network} ORDER BY updated_at DESC NULLS LAST, record_no DESC, place)"
    f" FILTER (socials.{network} <> '') AS {network}"
    for network in ("x", "youtube", "instagram", "linkedin", "mastodon", "bluesky")
)

AUTHOR_DIRECTORY = f"""
WITH {ITEMS},
bylines AS (
    SELECT * REPLACE (author.name AS title, NULL::VARCHAR AS summary), author.socials AS socials
    FROM (SELECT *, unnest(authors) AS author, generate_subscripts(authors, 1) AS place
          FROM items)),
{build_ascii_fold_cte("bylines")}
SELECT trim(lower(title), ' ') AS author_key, count(DISTINCT (feed, id)) AS items,
       count(DISTINCT news_site) AS sites, max(published_at) AS last_published_at, {_LATEST_SOCIAL_ACCOUNTS}
FROM folded WHERE author_key <> '' GROUP BY author_key"""

_CITATIONS = f"""{ITEMS},
citations AS MATERIALIZED (
    FROM (SELECT feed, id, 'launch' AS link_kind, unnest(launches).launch_id AS link_id FROM items
          UNION SELECT feed, id, 'event', unnest(events).event_id::VARCHAR FROM items)
    WHERE link_id IS NOT NULL)"""

LAUNCH_COVERAGE = f"""
WITH {_CITATIONS}
SELECT link_kind, link_id, count(*) AS items, count(*) FILTER (featured) AS featured_items,
       count(DISTINCT news_site) AS sites, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at
FROM citations JOIN items USING (feed, id) GROUP BY link_kind, link_id"""

STORY_THREADS = f"""
WITH RECURSIVE {_CITATIONS},
cited AS (
    SELECT {{'feed': feed, 'id': id}} AS item, link_kind || ' ' || link_id AS link FROM citations),
steps AS MATERIALIZED (
    SELECT DISTINCT a.link, b.link AS other FROM cited a JOIN cited b USING (item)),
reached AS (
    SELECT link, min(item) AS item FROM cited GROUP BY link
    UNION SELECT other, item FROM reached JOIN steps USING (link)),
smallest AS (SELECT link, min(item) AS thread FROM reached GROUP BY link),
threads AS (
    SELECT feed, id, coalesce(min(thread), {{'feed': feed, 'id': id}}) AS thread
    FROM items LEFT JOIN cited ON item.feed = feed AND item.id = id LEFT JOIN smallest USING (link)
    GROUP BY feed, id)
SELECT feed, id, thread.feed AS thread_feed, thread.id AS thread_id,
       count(*) OVER (PARTITION BY thread) AS thread_size
FROM threads"""

SOURCE_LISTING_STATUS = f"""
WITH {ITEMS}, {LISTED_SITES},
sightings AS (
    SELECT name AS news_site, landed_at FROM listings
    UNION ALL BY NAME SELECT news_site, id, published_at FROM items WHERE news_site IS NOT NULL)
SELECT news_site, min(landed_at) AS first_listed_at, max(landed_at) AS last_listed_at,
       count(id) AS items, max(published_at) AS last_published_at,
       CASE WHEN count(landed_at) = 0 THEN 'unlisted'
            WHEN max(landed_at) < (SELECT max(landed_at) FROM listings) THEN 'delisted'
            WHEN count(id) = 0 THEN 'silent' ELSE 'active' END AS status
FROM sightings GROUP BY news_site"""
