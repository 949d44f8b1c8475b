"""DuckDB SQL equivalents of the text processing queries."""

from newsloom.plans.common_sql import (
    CLASSIFIED,
    DELIVERIES,
    DESCRIPTIONS,
    ITEMS,
    CAPITALISED_PHRASES,
    TERMS,
    build_ascii_fold_cte,
)

_RECORDS = f"{DELIVERIES}, {build_ascii_fold_cte('deliveries')}"
_ITEMS = f"{ITEMS}, {build_ascii_fold_cte('items')}"

_RULE_MATCHES = r"""
rule_hits AS (
    SELECT row_no, rule_no, topic,
           regexp_matches(lower(summary), '(^|\W)' || regexp_escape(term) || '(\W|$)') AS is_whole
    FROM folded JOIN topic_rules ON contains(lower(summary), term))"""

_VOCABULARY = f"""{TERMS},
vocabulary AS (
    SELECT term, count(DISTINCT row_no) AS items, count(*) AS occurrences,
           ln((1 + (SELECT count(*) FROM folded)) / (1 + count(DISTINCT row_no))) + 1 AS idf
    FROM terms GROUP BY term),
weights AS (
    SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY row_no)) AS weight
    FROM (SELECT row_no, term, count(*) * min(idf) AS score
          FROM terms JOIN vocabulary USING (term) GROUP BY ALL))"""

FOLD_ASCII = f"WITH {_RECORDS} SELECT record_no, title, summary FROM folded"

CLASSIFY_TOPIC = (
    f"WITH {_RECORDS}, {CLASSIFIED} SELECT record_no, topic, rule_no FROM classified"
)

CLASSIFY_TOPIC_WHOLE_WORD = f"""
WITH {_RECORDS}, {_RULE_MATCHES}
SELECT *, topic <> substring_topic AS changed FROM (
    SELECT record_no, coalesce(arg_min(h.topic, rule_no) FILTER (is_whole), 'Others') AS topic,
           coalesce(arg_min(h.topic, rule_no), 'Others') AS substring_topic
    FROM folded LEFT JOIN rule_hits h USING (row_no) GROUP BY record_no)"""

TOPIC_RULE_AUDIT = f"""
WITH {_ITEMS}, {_RULE_MATCHES},
ranked AS (SELECT *, rule_no = min(rule_no) OVER (PARTITION BY row_no) AS wins FROM rule_hits)
SELECT rule_no, term, r.topic, count(row_no) AS matched, count(*) FILTER (wins) AS won,
       count(*) FILTER (wins AND NOT is_whole) AS won_inside_word
FROM topic_rules r LEFT JOIN ranked USING (rule_no) GROUP BY ALL"""

EXTRACT_KEYWORDS = f"""
WITH {_RECORDS}, {DESCRIPTIONS}
SELECT record_no, key_words, keyword_count FROM folded JOIN descriptions USING (row_no)"""

EXTRACT_ENTITIES = f"""
WITH {_RECORDS}, {DESCRIPTIONS}
SELECT record_no, entities, entity_count FROM folded JOIN descriptions USING (row_no)"""

CORPUS_VOCABULARY = f"""
WITH {_ITEMS}, {_VOCABULARY}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, items, occurrences, idf
FROM vocabulary"""

KEYWORDS_TFIDF_TOP = f"""
WITH {_ITEMS}, {_VOCABULARY}
SELECT feed, id,
       row_number() OVER (PARTITION BY row_no ORDER BY round(score, 6) DESC, term)::INT AS rank_no,
       term, score, weight
FROM weights JOIN folded USING (row_no) QUALIFY rank_no <= 5"""

# All item pairs with cosine similarity >= 0.5. find_related_items keeps only the top matches.
SIMILAR_ITEM_PAIRS = f"""
WITH {_ITEMS}, {_VOCABULARY},
vectors AS (SELECT row_no, feed, id, term, weight FROM weights JOIN folded USING (row_no))
SELECT a.feed, a.id, b.feed AS related_feed, b.id AS related_id,
       sum(a.weight * b.weight) AS similarity
FROM vectors a JOIN vectors b ON a.term = b.term AND a.row_no <> b.row_no
GROUP BY ALL HAVING sum(a.weight * b.weight) >= 0.5"""

ENTITY_MENTIONS = rf"""
WITH RECURSIVE {_ITEMS},
holders AS (
    SELECT row_no, phrase, entity_type, ' ' || summary || ' ' AS padded
    FROM folded JOIN gazetteer ON contains(summary, phrase) WHERE phrase <> ''),
occurrences AS (
    SELECT *, strpos(padded[2:-2], phrase) AS start_pos FROM holders
    UNION ALL
    SELECT * REPLACE (start_pos + strpos(padded[start_pos + 2:-2], phrase) AS start_pos)
    FROM occurrences WHERE contains(padded[start_pos + 2:-2], phrase)),
hits AS MATERIALIZED (
    SELECT row_no, start_pos, start_pos + length(phrase) AS end_pos, phrase, entity_type
    FROM occurrences
    WHERE NOT regexp_matches(padded[start_pos] || padded[start_pos + length(phrase) + 1], '\w')
    QUALIFY row_number() OVER (PARTITION BY row_no, start_pos ORDER BY length(phrase) DESC) = 1),
chained AS MATERIALIZED (
    SELECT *, (SELECT min(start_pos) FROM hits n
               WHERE n.row_no = h.row_no AND n.start_pos >= h.end_pos)
        AS next_pos FROM hits h),
taken AS (
    (FROM chained QUALIFY start_pos = min(start_pos) OVER (PARTITION BY row_no))
    UNION ALL
    SELECT c.* FROM taken t JOIN chained c ON c.row_no = t.row_no AND c.start_pos = t.next_pos)
SELECT feed, id, start_pos::INT AS start_pos, phrase, entity_type
FROM taken JOIN folded USING (row_no) WHERE entity_type IN ('PERSON', 'ORGANIZATION', 'GPE')"""

GAZETTEER_CANDIDATES = f"""
WITH {_ITEMS}, {CAPITALISED_PHRASES}
SELECT phrase, count(DISTINCT row_no) AS items, count(*) AS mentions,
       count(DISTINCT news_site) AS sites
FROM runs JOIN folded USING (row_no) ANTI JOIN gazetteer USING (phrase)
WHERE contains(phrase, ' ') AND NOT EXISTS (
    FROM stop_words WHERE list_contains(string_split(lower(phrase), ' '), word))
GROUP BY phrase HAVING count(DISTINCT row_no) >= 3"""
