"""Mention counts, co-occurrence and centrality of the people, organisations and places in facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from newsloom.functions.text import split_list
from newsloom.functions.timestamps import month_start
from newsloom.operators.graph import count_cooccurrences, rank_members
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.operators.ordering import top_per_group
from newsloom.schemas import ITEM_KEY_ID_FIRST, ENTITY_TYPES, ITEM_KEY, NO_ENTITIES
from newsloom.sources.workspace import materialize

_TYPE_SUFFIX_PATTERN = rf" \(({'|'.join(ENTITY_TYPES)})\)\z"


def top_by_month(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top entities by distinct item count for each month and entity type."""
    counts = (
        facts.filter(col("published_at").isNotNull())
        .withColumn("entity", explode(_entities()))
        .groupBy(month_start(col("published_at")).alias("month_start"), "entity")
        .agg(count_distinct(*ITEM_KEY).alias("items"))
        .withColumn("entity_type", regexp_extract("entity", _TYPE_SUFFIX_PATTERN, 1))
        .withColumn("name", regexp_replace("entity", _TYPE_SUFFIX_PATTERN, ""))
        .filter(col("entity_type") != "")
    )
    ranked = top_per_group(
        counts, ["month_start", "entity_type"], [desc("items"), "name"], limit
    )
    return ranked.select("month_start", "entity_type", "rank_no", "name", "items")


def compute_cooccurrence(facts: DataFrame) -> DataFrame:
    """Return entity pairs that co-occur in at least two items, with their ``lift``.

    Some item ids accumulate very long entity lists, which would generate too many pairs. When two
    items share a pair, the one with the shorter list cannot be either entity's longest item. Each
    entity's longest item is therefore skipped when generating candidate pairs, and is only checked
    afterwards for the candidates that other items produced.
    """
    mentions, entities = _index_item_entities(facts)
    pruned_mentions = mentions.filter(col("item") != col("longest")).select(
        "item", "number"
    )
    pairs = count_cooccurrences(pruned_mentions, pruned_mentions).filter(
        col("a") < col("b")
    )
    for side, other_side in ("ab", "ba"):
        entity_stats = entities.toDF(
            f"entity_{side}", f"items_{side}", f"longest_{side}", side
        )
        join_keys = [f"longest_{side}", other_side]
        mention_flags = mentions.select("item", "number", lit(1)).toDF(
            *join_keys, f"in_{side}"
        )
        pairs = lookup(pairs, broadcast_if_small(entity_stats), side)
        pairs = lookup(pairs, mention_flags, join_keys).fillna(0, f"in_{side}")

    deduped_in_b = when(col("longest_a") != col("longest_b"), col("in_b")).otherwise(0)
    sides = [
        expr(f"struct(entity_{side} AS name, items_{side} AS items)") for side in "ab"
    ]
    first = least(*sides)
    second = greatest(*sides)
    total_items = facts.agg(count_distinct(*ITEM_KEY)).scalar()
    count_product = col("items_a").cast("double") * col("items_b")
    return (
        pairs.withColumn("items_both", col("weight") + col("in_a") + deduped_in_b)
        .filter(col("items_both") > 1)
        .select(
            first["name"], second["name"], "items_both", first["items"], second["items"]
        )
        .toDF("entity_a", "entity_b", "items_both", "items_a", "items_b")
        .withColumn(
            "lift", col("items_both").cast("double") * total_items / count_product
        )
    )


def compute_centrality(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the entity co-occurrence graph, excluding isolated entities."""
    mentions, entities = _index_item_entities(facts)
    co_mentions = mentions.filter(col("size") > 1)
    memberships = co_mentions.select("item", "number", "size").toDF(
        "group", "member", "size"
    )
    return (
        entities.join(_count_neighbours(co_mentions), "number")
        .join(rank_members(memberships, iterations).toDF("number", "score"), "number")
        .select("entity", "neighbours", "score")
    )


def _entities() -> Column:
    return split_list(col("entities"), NO_ENTITIES)


def _index_item_entities(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign surrogate keys and return an item-entity bridge table and an entity table.

    The bridge table has ``item`` (item key), ``size`` (the item's entity count), ``number`` (entity
    key) and ``longest`` (of the items mentioning the entity, the one with the most entities). The
    entity table has ``entity``, ``items`` (its item count), ``longest`` and ``number``.
    """
    row_id = monotonically_increasing_id()
    mentions = facts.select(
        *ITEM_KEY_ID_FIRST, explode(_entities()).alias("entity")
    ).distinct()
    mentions = materialize(mentions, "mentions")
    items = (
        mentions.groupBy(*ITEM_KEY_ID_FIRST)
        .agg(count("*").alias("size"))
        .withColumn("item", row_id)
    )
    mentions = lookup(mentions, materialize(items, "items"), ITEM_KEY_ID_FIRST, "inner")
    longest_item = max_by("item", struct("size", "item")).alias("longest")
    entities = mentions.groupBy("entity").agg(count("*").alias("items"), longest_item)
    entities = materialize(entities.withColumn("number", row_id), "entities")
    item_entities = lookup(mentions, entities, "entity").select(
        "item", "size", "number", "longest"
    )
    return materialize(item_entities, "holdings"), entities


def _count_neighbours(mentions: DataFrame) -> DataFrame:
    """Count the distinct co-occurring entities for each entity key (``number``).

    Entities with the same item set, identified by a 128-bit hash, are processed as one group. Their
    neighbours are the other entities in their longest item, plus any found only in their other
    items.
    """
    item_set_hash = struct(*(bit_xor(xxhash64(lit(seed), "item")) for seed in (1, 2)))
    entities = mentions.groupBy("number", "longest").agg(
        item_set_hash.cast("struct<high: long, low: long>").alias("holders"),
        F.max("size").alias("size"),
    )
    groups = entities.groupBy("holders", "longest", "size").agg(
        F.min("number").alias("kind"), count("*").alias("alike")
    )
    groups = materialize(groups, "kinds")
    mentions = lookup(
        mentions.withColumnRenamed("number", "kind"), groups, "kind", "left_semi"
    )
    pruned_mentions = mentions.filter(col("item") != col("longest")).select(
        "item", "kind"
    )
    mentions = mentions.select("item", "kind")
    extra_neighbours = (
        count_cooccurrences(pruned_mentions, mentions)
        .transform(lookup, groups.select(col("kind").alias("a"), "longest"), "a")
        .join(mentions.toDF("longest", "b"), ["longest", "b"], "left_anti")
        .transform(lookup, groups.select(col("kind").alias("b"), "alike"), "b")
        .groupBy(col("a").alias("kind"))
        .agg(F.sum("alike").alias("added"))
    )
    neighbour_count = (col("size") - 1 + coalesce("added", lit(0))).alias("neighbours")
    counts = groups.join(extra_neighbours, "kind", "left").select(
        "holders", neighbour_count
    )
    return lookup(entities, counts, "holders").select("number", "neighbours")
