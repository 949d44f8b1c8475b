"""DuckDB SQL for the only model result that can be expressed in SQL.

The other models are tested on held-out rows or against NumPy.
"""

from newsloom.plans.common_sql import CLASSIFIED, ITEMS, build_ascii_fold_cte

SUGGEST_RULE_TERMS = f"""
WITH {ITEMS}, {build_ascii_fold_cte("items")}, {CLASSIFIED},
uses AS (
    SELECT row_no, term, row_number() OVER (PARTITION BY row_no ORDER BY word_no) AS place
    FROM (SELECT row_no, unnest(found) AS term, generate_subscripts(found, 1) AS word_no
          FROM (SELECT row_no, regexp_extract_all(lower(summary), '\\w\\w+') AS found FROM folded))
    WHERE term NOT IN (SELECT word FROM stop_words)),
vocabulary AS (
    SELECT term, count(*) AS n, pow(n, 0.75) / sum(pow(n, 0.75)) OVER () AS chance
    FROM uses GROUP BY term),
meetings AS (
    SELECT a.term, b.term AS context, count(*) AS together
    FROM (SELECT *, place + unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS near FROM uses) a
    JOIN uses b ON b.row_no = a.row_no AND b.place = a.near
    WHERE a.term <> b.term GROUP BY ALL),
associations AS (
    SELECT m.term, context, ln((together + 2) / (8 * t.n * c.chance + 2)) AS weight
    FROM meetings m JOIN vocabulary t USING (term) JOIN vocabulary c ON c.term = context),
vectors AS (
    SELECT term, context, weight / sqrt(sum(weight * weight) OVER (PARTITION BY term)) AS weight
    FROM associations WHERE weight > 0),
seeds AS (
    SELECT DISTINCT topic, unnest(regexp_extract_all(lower(term), '\\w\\w+')) AS term
    FROM topic_rules),
profiles AS (
    SELECT topic, context, total / sqrt(sum(total * total) OVER (PARTITION BY topic)) AS wanted
    FROM (SELECT topic, context, sum(weight) AS total FROM vectors JOIN seeds USING (term)
          GROUP BY ALL)),
best_topics AS (
    SELECT term, topic, round(sum(weight * wanted), 9) AS similarity
    FROM vectors JOIN profiles USING (context) GROUP BY term, topic
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY similarity DESC, topic DESC) = 1),
candidates AS (
    SELECT term, count(*) AS items, count(*) FILTER (rule_no IS NULL) AS unclassified_items
    FROM (SELECT DISTINCT row_no, rule_no,
                 unnest(regexp_extract_all(summary, '\\b[a-z][a-z]+\\b')) AS term FROM classified)
    GROUP BY term)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY similarity DESC, term)::INT AS rank_no,
       term, similarity, items, unclassified_items
FROM best_topics JOIN candidates c USING (term)
WHERE items >= 10 AND term NOT IN (SELECT term FROM seeds)
  AND NOT EXISTS (FROM topic_rules r WHERE contains(c.term, r.term))
QUALIFY rank_no <= 10"""
