"""Rule-based topic classification.

A rule (rule_no, term, topic) matches when its term is a substring of the lowercased summary. The
lowest matching rule_no takes precedence. Inputs must have an ASCII-folded ``summary``, and rows
sharing a ``key`` must be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from newsloom.functions.text import contains_word, sql_string_literal
from newsloom.operators.joins import is_broadcastable, lookup_elements, collect_if_small
from newsloom.schemas import DEFAULT_TOPIC
from newsloom.sources.workspace import materialize

# Maximum number of rules to inline in the query. Larger rule sets use an Aho-Corasick automaton
# that scans each text once, falling back to a join if the rules are too large to broadcast.
MAX_INLINE_RULES = 100

_RULE = "struct<rule_no: bigint, term: string, topic: string>"
_NO_RULE = f"CAST(NULL AS {_RULE})"


def with_topic(rows: DataFrame, key: Sequence[str], rules: DataFrame) -> DataFrame:
    """Add the first matching rule's ``topic`` and ``rule_no``, or the default topic and null."""
    return (
        _with_matches(rows, key, rules, first_only=True)
        .withColumn("_rule", get("_matches", 0))
        .withColumns(
            {"topic": _topic_or_default(col("_rule")), "rule_no": col("_rule.rule_no")}
        )
        .drop("_text", "_matches", "_rule")
    )


def compare_whole_word_topics(
    rows: DataFrame, key: Sequence[str], rules: DataFrame
) -> DataFrame:
    """Compare the topics assigned by whole-word matching and substring matching."""
    whole_word_matches = F.filter("_matches", _is_whole_word)
    topics_df = _with_matches(rows, key, rules).select(
        *key,
        _topic_or_default(get(whole_word_matches, 0)).alias("topic"),
        _topic_or_default(get("_matches", 0)).alias("substring_topic"),
    )
    return topics_df.withColumn("changed", col("topic") != col("substring_topic"))


def audit_rules(rows: DataFrame, key: Sequence[str], rules: DataFrame) -> DataFrame:
    """Count each rule's matching rows, first matches, and first matches on a partial word only."""
    matches_df = _with_matches(rows, key, rules).select(
        "_text", posexplode_outer("_matches").alias("place", "rule")
    )
    is_first_match = col("place") == 0
    counts_df = matches_df.groupBy("rule.rule_no").agg(
        count("*").alias("matched"),
        count_if(is_first_match).alias("won"),
        count_if(is_first_match & ~_is_whole_word(col("rule"))).alias(
            "won_inside_word"
        ),
    )
    return rules.join(counts_df, "rule_no", "left").fillna(
        0, ["matched", "won", "won_inside_word"]
    )


def _topic_or_default(rule: Column) -> Column:
    return coalesce(rule["topic"], lit(DEFAULT_TOPIC))


def _is_whole_word(rule: Column) -> Column:
    return contains_word(col("_text"), rule["term"])


def _with_matches(
    rows: DataFrame, key: Sequence[str], rules: DataFrame, first_only: bool = False
) -> DataFrame:
    """Add ``_text`` (the lowercased summary) and ``_matches`` (matching rules in priority order).

    ``first_only`` allows matching to short-circuit after the first match.
    """
    rows = rows.withColumn("_text", lower("summary"))
    rules = rules.select("rule_no", "term", "topic")
    inline_rules = collect_if_small(rules, MAX_INLINE_RULES)
    if inline_rules is None:
        rules = materialize(rules, "rules")
        if is_broadcastable(rules):
            return rows.withColumn("_matches", _match_by_automaton(rules, first_only))
        return _match_by_join(rows, key, rules)
    rules_sql = ", ".join([*map(_build_rule_match_sql, sorted(inline_rules)), _NO_RULE])
    matches_sql = (
        f"array(coalesce({rules_sql}))"
        if first_only
        else f"array_compact(array({rules_sql}))"
    )
    return rows.withColumn("_matches", expr(matches_sql))


def _build_rule_match_sql(rule: Row) -> str:
    term = sql_string_literal(rule.term)
    topic = sql_string_literal(rule.topic)
    fields = f"{rule.rule_no:d}L AS rule_no, {term} AS term, {topic} AS topic"
    return f"IF(contains(_text, {term}), struct({fields}), NULL)"


def _match_by_automaton(rules: DataFrame, first_only: bool) -> Column:
    """Match ``_text`` using Aho-Corasick, whose scan cost is independent of the number of rules."""
    broadcast_rules = rules.sparkSession.sparkContext.broadcast(
        rules.toArrow().sort_by("rule_no")
    )

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sorted_rules = broadcast_rules.value.to_struct_array().combine_chunks()
        indices_by_term: dict[str, list[int]] = {"": []}
        for index, term in enumerate(broadcast_rules.value["term"].to_pylist()):
            indices_by_term.setdefault(term, []).append(index)
        automaton = ahocorasick.Automaton()
        for term in indices_by_term:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def find_rule_indices(text: str | None) -> list[int]:
            if text is None:
                return []
            terms = (
                {term for _, term in automaton.iter(text)} if len(automaton) else set()
            )
            indices = sorted(
                index for term in {"", *terms} for index in indices_by_term[term]
            )
            return indices[:1] if first_only else indices

        for texts in batches:
            rule_indices = pa.array(
                map(find_rule_indices, texts.to_pylist()), pa.list_(pa.int64())
            )
            yield pa.ListArray.from_arrays(
                rule_indices.offsets, sorted_rules.take(rule_indices.values)
            )

    return arrow_udf(match_batches, f"array<{_RULE}>")("_text")


def _match_by_join(rows: DataFrame, key: Sequence[str], rules: DataFrame) -> DataFrame:
    """Match any number of rules by joining on every substring with the length of some rule term."""
    term_lengths = rules.agg(collect_set(length("term"))).first()[0]
    rules_by_term_df = rules.groupBy("term").agg(
        collect_list(struct("rule_no", "term", "topic"))
    )

    def extract_substrings(ascii_bytes: Column) -> Column:
        def get_substrings_at(start: Column) -> Column:
            return array(
                *(substring(ascii_bytes, start, n).cast("string") for n in term_lengths)
            )

        start_positions = sequence(lit(1), greatest(length(ascii_bytes), lit(1)))
        return array_distinct(flatten(transform(start_positions, get_substrings_at)))

    candidates = transform(array(col("_text").cast("binary")), extract_substrings)[0]
    matches_df = lookup_elements(
        rows, key, candidates, rules_by_term_df, into="_matches"
    )
    return matches_df.withColumn("_matches", sort_array(flatten("_matches")))
