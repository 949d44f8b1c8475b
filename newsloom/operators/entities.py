"""Gazetteer-based entity matching. Inputs must have an ASCII-folded ``summary``.

The gazetteer (phrase, entity_type) is always joined, never collected, so it can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    inline,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    when,
)

from newsloom.functions.text import capitalised_runs, entity_label
from newsloom.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    lookup,
    lookup_elements,
)
from newsloom.schemas import ITEM_KEY_ID_FIRST, ENTITY_TYPES, ITEM_KEY


def filter_supported_entity_types(entities: DataFrame) -> DataFrame:
    """Keep only people, organisations and places."""
    return entities.filter(col("entity_type").isin(*ENTITY_TYPES))


def with_entities(
    rows: DataFrame, key: Sequence[str], gazetteer: DataFrame
) -> DataFrame:
    """Add ``names``: 'Name (TYPE)' for capitalised phrases found in the gazetteer, in text order."""
    labels = filter_supported_entity_types(gazetteer).select(
        "phrase", entity_label(col("phrase"), col("entity_type"))
    )
    return lookup_elements(
        rows, key, capitalised_runs(col("summary")), labels, into="names"
    )


def possible_names(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct candidate ``phrase``. Supports streaming input.

    Unknown phrases are dropped only if the gazetteer can be broadcast, as a shuffle join would be
    skewed by common names. Aggregate the rows first, then pass the counts to ``known_names``.
    """
    phrases = array_distinct(capitalised_runs(col("summary")))
    candidates = rows.withColumn("phrase", explode(phrases)).drop("summary")
    entities = filter_supported_entity_types(gazetteer)
    return (
        candidates.join(broadcast(entities), "phrase", "left_semi")
        if is_broadcastable(entities)
        else candidates
    )


def known_names(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Keep rows whose ``phrase`` is a known person, organisation or place, adding entity_type."""
    return rows.join(
        broadcast_if_small(filter_supported_entity_types(gazetteer)), "phrase"
    )


def mentions(items: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return gazetteer matches with their ``start_pos``, even within longer capitalised phrases.

    Overlaps are resolved leftmost-longest. Unsupported entity types take part in overlap
    resolution, so 'Lake Victoria' suppresses 'Victoria', but they are not returned.
    """
    window = Window.partitionBy(*ITEM_KEY_ID_FIRST).orderBy(
        "start_pos", desc("end_pos")
    )
    prev_max_end = F.max("end_pos").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = coalesce(col("start_pos") >= prev_max_end, lit(True))
    match_struct = struct(
        "start_pos", -col("end_pos"), "end_pos", "phrase", "entity_type"
    )
    overlap_groups = (
        _find_phrase_matches(items, gazetteer)
        .withColumn("opens_chain", is_group_start.cast("int"))
        .withColumn("chain", F.sum("opens_chain").over(window))
        .groupBy(*ITEM_KEY_ID_FIRST, "chain")
        .agg(sort_array(collect_list(match_struct)).alias("overlapping"))
    )
    selected = overlap_groups.select(
        *ITEM_KEY, inline(_select_leftmost_longest(col("overlapping")))
    )
    return filter_supported_entity_types(selected).select(
        *ITEM_KEY, "start_pos", "phrase", "entity_type"
    )


def find_unknown_names(
    items: DataFrame, gazetteer: DataFrame, stop_words: DataFrame, min_items: int = 3
) -> DataFrame:
    """Return frequent multi-word capitalised phrases with no gazetteer entry and no stop words."""
    candidates = (
        items.withColumn("phrase", explode(capitalised_runs(col("summary"))))
        .filter(col("phrase").contains(" "))
        .groupBy(*ITEM_KEY_ID_FIRST, "news_site", "phrase")
        .agg(count("*").alias("mentions"))
        .groupBy("phrase")
        .agg(
            count("*").alias("items"),
            F.sum("mentions").alias("mentions"),
            count_distinct("news_site").alias("sites"),
        )
        .filter(col("items") >= min_items)
        .join(gazetteer, "phrase", "left_anti")
    )
    tokens = split(lower("phrase"), " ")
    with_stop_words = lookup_elements(
        candidates,
        ["phrase"],
        tokens,
        stop_words.select("word", "word"),
        into="stop_words",
    )
    return with_stop_words.filter(size("stop_words") == 0).drop("stop_words")


def gazetteer_agreement(predictions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Evaluate predicted ``names`` against the gazetteer matches in ``runs``, per entity type.

    ``recall`` is the fraction of gazetteer matches predicted, and ``listed_share`` the fraction of
    predictions that are in the gazetteer with the same type. A name counts once per summary.
    """
    phrases = predictions.select(
        "names", explode(array_distinct("runs")).alias("phrase")
    )
    # Compute before the join to avoid shuffling the whole names array with every phrase.
    predicted_types = [
        when(
            array_contains("names", entity_label(col("phrase"), lit(entity_type))),
            entity_type,
        )
        for entity_type in ENTITY_TYPES
    ]
    phrases = phrases.select(
        "phrase", array_compact(array(*predicted_types)).alias("found_as")
    )
    label = entity_label(col("phrase"), col("entity_type"))
    recall_stats = (
        known_names(phrases, gazetteer)
        .groupBy("entity_type")
        .agg(
            count("*").alias("known_mentions"),
            avg(array_contains("found_as", col("entity_type")).cast("int")).alias(
                "recall"
            ),
        )
    )
    gazetteer_labels = gazetteer.select(label.alias("label"), lit(1).alias("listed"))
    precision_stats = (
        predictions.select(explode(array_distinct("names")).alias("label"))
        .join(broadcast_if_small(gazetteer_labels), "label", "left")
        .groupBy(
            btrim(substring_index("label", " ", -1), lit("()")).alias("entity_type")
        )
        .agg(
            count("*").alias("names"),
            (count("listed") / count("*")).alias("listed_share"),
        )
    )
    return recall_stats.join(precision_stats, "entity_type", "full")


def _first_token(text: Column) -> Column:
    return regexp_extract(text, r"(?s)^(?:\w+|.)", 0)


def _find_phrase_matches(items: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find all phrase occurrences that are not adjacent to a letter, digit or underscore.

    Each candidate start position yields a substring one character longer than the longest phrase.
    Its first token determines which prefix lengths to check, and prefixes are matched by equi-join.
    """
    phrases = gazetteer.filter(col("phrase").rlike(r"\A\p{ASCII}+\z"))
    # Collects at most 128 codes: non-ASCII phrases are excluded, as they cannot match folded text.
    max_length, first_char_codes = phrases.agg(
        F.max(F.length("phrase")), collect_set(F.ascii("phrase"))
    ).first()
    lengths_by_token = phrases.groupBy(_first_token(col("phrase")).alias("token")).agg(
        collect_set(F.length("phrase")).alias("lengths")
    )
    substrings = _extract_candidate_substrings(
        items, first_char_codes, (max_length or 0) + 1
    )
    length = col("length")
    next_character = substring("stretch", length + 1, 1)
    candidates = (
        substrings.withColumn("token", _first_token(col("stretch")))
        .transform(lookup, broadcast_if_small(lengths_by_token), "token")
        .withColumn("length", explode("lengths"))
        .filter((length <= F.length("stretch")) & ~next_character.rlike(r"\w"))
        .select(
            *ITEM_KEY,
            "start_pos",
            (col("start_pos") + length).alias("end_pos"),
            left("stretch", length).alias("phrase"),
        )
    )
    return candidates.join(broadcast_if_small(phrases), "phrase")


def _extract_candidate_substrings(
    items: DataFrame, first_char_codes: list[int], width: int
) -> DataFrame:
    """Extract up to ``width`` characters at each given first character that is not mid-word.

    Only those positions are exploded into rows. Each ``start_pos`` is the running sum of the gaps
    between candidates, computed in a window over a single summary.
    """
    char_class = "".join(rf"\x{code:02x}" for code in first_char_codes)
    start_pattern = rf"(?=[{char_class}])(?<!\w)" if char_class else "(?!)"
    substrings = regexp_extract_all(
        "summary", lit(rf"(?s){start_pattern}(?=(.{{1,{width}}}))"), 1
    )
    # Prepend a space so that a match at the very start also has a gap and positions are 1-based.
    gaps = split(concat(lit(" "), "summary"), start_pattern)
    candidates = arrays_zip(substrings.alias("stretch"), gaps.alias("gap"))
    window = Window.partitionBy(*ITEM_KEY_ID_FIRST).orderBy("number")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        items.select(*ITEM_KEY, posexplode_outer(candidates).alias("number", "place"))
        .select(
            *ITEM_KEY, "number", "place.stretch", F.length("place.gap").alias("gap")
        )
        .dropna(subset="stretch")
        .select(
            *ITEM_KEY,
            F.sum("gap").over(running_window).cast("int").alias("start_pos"),
            "stretch",
        )
    )


def _select_leftmost_longest(matches: Column) -> Column:
    """Greedily select non-overlapping matches from an array sorted by start, then longest first."""

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        is_disjoint = candidate["start_pos"] >= element_at(acc, -1)["end_pos"]
        return when(is_disjoint, concat(acc, array(candidate))).otherwise(acc)

    return aggregate(matches, F.slice(matches, 1, 1), append_if_disjoint)
