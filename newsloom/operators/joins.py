"""Join helpers that handle key skew and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from newsloom.sources.workspace import materialize

# Maximum on-disk size for broadcasting a dimension table or word list.
MAX_BROADCAST_BYTES = 16 * 2**20

# Also cap the row count: a narrow row takes a few bytes on disk but over 100 when broadcast.
MAX_BROADCAST_ROWS = 500_000

# Number of most frequent keys to broadcast when the full vocabulary exceeds these limits.
MAX_COMMON_KEYS = 200_000

# Maximum number of frequent keys to salt; any other key accounts for under 0.1% of rows.
_MAX_SALTED_KEYS = 1_000

# Build one range filter per bucket of 2**20 ids, or a single range if there are too many buckets.
_STRETCH_BITS = 20
_MAX_RANGES = 32


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is known to fit; otherwise return it unchanged."""
    return broadcast(table) if is_broadcastable(table) else table


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts tables below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles larger ones.
    Adaptive query execution (AQE) splits skewed partitions only if both sides are shuffled for the
    join itself. With plain equality, a table already grouped by the join key would skip its
    shuffle. Null-safe equality hashes differently, so skew join optimization still applies.
    """
    aliases = {name: f"_lookup_{name}" for name in _normalize_join_keys(on)}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` with salting, for skewed keys and a table that grows with the input.

    If the table is too large to broadcast, an extra pass over ``rows`` estimates the most frequent
    keys. Hot keys are salted, and their lookup rows are replicated once per salt value.
    """
    if is_broadcastable(table):
        return lookup(rows, broadcast(table), on, how)
    # Force a sort-merge join, or Spark might broadcast the table based on its compressed size.
    table = table.hint("merge")
    key_hash = xxhash64(*_normalize_join_keys(on))
    num_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count, top_keys = (
        rows.select(key_hash.alias("key"))
        .selectExpr(
            "count(*)", f"approx_top_k(key, {min(num_buckets, _MAX_SALTED_KEYS)})"
        )
        .first()
    )
    hot_keys = {
        value: count
        for value, count in top_keys
        if count > max(row_count / num_buckets, 1)
    }
    if not hot_keys:
        return lookup(rows, table, on, how)
    num_salts = when(
        key_hash.isin(*hot_keys), num_buckets * max(hot_keys.values()) // row_count + 1
    ).otherwise(1)
    # Hashing the partition id spreads out exact duplicates and is stable across task retries.
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash("*", spark_partition_id()), num_salts)
    )
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(
        salted_df, replicated_df, [*_normalize_join_keys(on), "_salt"], how
    ).drop("_salt")


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, on: str, frequency: str
) -> DataFrame:
    """Look up highly skewed keys, such as words, using the table's ``frequency`` column.

    The most frequent keys cover most rows and use a broadcast join. Only the remaining rows, which
    have no hot keys, go through a shuffle join.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), on, "left")
    top_keys_df = table.orderBy(desc(frequency), on).limit(MAX_COMMON_KEYS)
    hot_keys_df = broadcast_if_small(materialize(top_keys_df, "common-keys"))
    unmatched_df = rows.join(hot_keys_df, on, "left_anti")
    return rows.join(hot_keys_df, on).unionByName(lookup(unmatched_df, table, on))


def lookup_elements(
    rows: DataFrame, key: Sequence[str], elements: Column, table: DataFrame, into: str
) -> DataFrame:
    """Look up each array element and collect the matched values, in order, in the column ``into``.

    ``table`` has two columns: a unique element and its value. Rows sharing a ``key`` must be exact
    duplicates and are deduplicated. Other columns are kept on the first exploded element to avoid
    a join back. Input already grouped by ``key`` is not reshuffled if the table can be broadcast.
    """
    payload_cols = [name for name in rows.columns if name not in key and name != into]
    packed_df = rows.select(
        *key, struct(*payload_cols).alias("_row"), elements.alias("_elements")
    )
    exploded_df = packed_df.select(
        "*", posexplode_outer("_elements").alias("_pos", "_element")
    )
    is_first = coalesce("_pos", lit(0)) == 0
    exploded_df = exploded_df.withColumn("_row", when(is_first, col("_row")))
    table = table.toDF("_element", "_value").dropna(subset="_element")
    if is_broadcastable(table):
        joined_df = exploded_df.join(broadcast(table), "_element", "left")
    else:
        joined_df = lookup(exploded_df, table, "_element")
    indexed_value = when(col("_value").isNotNull(), struct("_pos", "_value"))
    grouped_df = joined_df.groupBy(*key).agg(
        # Unlike ``first``, ``collect_set`` does not copy the row again for every later element.
        get(collect_set("_row"), 0).alias("_row"),
        sort_array(collect_set(indexed_value))["_value"].alias(into),
    )
    return grouped_df.select(*key, "_row.*", into)


def build_key_filter(
    batch_df: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters stored rows to the keys present in the batch.

    The first key column must be an integer. Its ranges are pushed down to the Parquet reader for
    data skipping. The remaining rows are semi-joined to the batch keys, broadcast if they fit.
    """
    keys_df = materialize(batch_df.select(*on).dropna().distinct(), "batch-keys")
    id_col = col(on[0])
    bounds = F.min(id_col), F.max(id_col)
    buckets_df = keys_df.groupBy(shiftright(id_col, _STRETCH_BITS)).agg(*bounds)
    bucket_bounds = collect_if_small(buckets_df, _MAX_RANGES)
    range_filters = [
        id_col.between(*row[-2:])
        for row in bucket_bounds or keys_df.agg(*bounds).collect()
    ]
    return lambda stored_df: stored_df.filter(reduce(or_, range_filters)).join(
        broadcast_if_small(keys_df), list(on), "left_semi"
    )


def collect_if_small(table: DataFrame, limit: int) -> list[Row] | None:
    """Collect a table of at most ``limit`` rows, or return None so the caller can use a join."""
    rows = table.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the row count and the optimizer's size estimate fit the broadcast limits.

    An unknown size is treated as too large. A key takes at least one byte, so the count is skipped
    when the size in bytes is within the row limit.
    """
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes > MAX_BROADCAST_BYTES:
        return False
    return size_bytes <= MAX_BROADCAST_ROWS or table.count() <= MAX_BROADCAST_ROWS


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
