"""Keyword and entity dimensions and their bridge tables, used by dashboards to filter and group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from newsloom.concurrency import map_concurrently
from newsloom.functions.text import split_list
from newsloom.operators.dimensions import build_new_members
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.operators.versions import latest_facts
from newsloom.schemas import (
    ITEM_KEY_ID_FIRST,
    INT,
    ITEM_KEY,
    LONG,
    NO_ENTITIES,
    NO_KEYWORDS,
    TEXT,
    struct_of,
)
from newsloom.sources.table import Table
from newsloom.sources.warehouse import Tables, Warehouse
from newsloom.sources.workspace import materialize, scratch

# Maps each label kind to its fact column and that column's placeholder for an empty list.
KINDS = {"keyword": ("key_words", NO_KEYWORDS), "entity": ("entities", NO_ENTITIES)}

LABEL_SCHEMA = struct_of(label_id=LONG, name=TEXT)
BRIDGE_SCHEMA = struct_of(feed=TEXT, id=LONG, label_id=LONG, mentions=INT)


@scratch()
def load_bridges(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Refresh ``dim_<kind>`` and ``bridge_<kind>`` from each item's latest row, and read them back.

    Dimensions are append-only, so surrogate keys are stable. They are written first, so bridge rows
    are never orphaned.
    """
    label_arrays = [
        split_list(col(name), placeholder).alias(kind)
        for kind, (name, placeholder) in KINDS.items()
    ]
    items = materialize(
        latest_facts(source.facts()).select(*ITEM_KEY, *label_arrays), "labels"
    )

    def load_bridge(kind: str) -> DataFrame:
        dimension = Table(
            warehouse.spark, f"{warehouse.folder}/dim_{kind}", LABEL_SCHEMA
        )
        bridge = Table(
            warehouse.spark, f"{warehouse.folder}/bridge_{kind}", BRIDGE_SCHEMA
        )
        mentions = items.select(*ITEM_KEY, explode(kind).alias("name"))
        dimension.append(build_new_members(dimension.read(), mentions))
        labels = broadcast_if_small(dimension.read())
        keyed_mentions = lookup(mentions, labels, "name")
        bridge.replace(
            keyed_mentions.groupBy(*ITEM_KEY_ID_FIRST, "label_id").agg(
                count("*").alias("mentions")
            )
        )
        label_cols = lit(kind).alias("kind"), col("name").alias("label")
        return lookup(bridge.read(), labels, "label_id").select(
            *ITEM_KEY, *label_cols, *BRIDGE_SCHEMA.names[2:]
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(warehouse.spark, KINDS, load_bridge)
    )
