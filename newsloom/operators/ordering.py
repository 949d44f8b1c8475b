"""Row numbers, running totals and lag/lead for large or skewed groups.

A standard window sorts each group in a single task, and one feed accounts for most rows. These
helpers range-partition the rows into evenly sized slices and run windows within each slice.
Per-slice aggregates propagate offsets and first/last values across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from newsloom.operators.joins import lookup
from newsloom.sources.workspace import materialize, get_partition_count

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
_WHOLE = "_whole"


def with_running_total(
    rows: DataFrame, group: Sequence[str], order: SortOrder, value: Column, into: str
) -> DataFrame:
    """Add the inclusive running total of ``value`` per group. ``order`` must have no ties."""
    if not group:
        single_group_df = rows.withColumn(_WHOLE, lit(True))
        return with_running_total(single_group_df, [_WHOLE], order, value, into).drop(
            _WHOLE
        )

    partitioned_df = _slice(rows, group, order)
    row_window, slice_window = _build_window_specs(group, order)
    slice_totals_df = partitioned_df.groupBy(*group, _SLICE).agg(
        F.sum(value).alias("_sum")
    )
    offset = F.sum("_sum").over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
    boundaries_df = slice_totals_df.select(
        *group, _SLICE, offset.alias("_carried")
    ).dropna(subset="_carried")
    local_total = F.sum(value).over(
        row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _join_slice_boundaries(partitioned_df, boundaries_df, group).select(
        *rows.columns, (local_total + coalesce("_carried", lit(0))).alias(into)
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: SortOrder, into: str
) -> DataFrame:
    """Add a one-based row number per group. An empty ``group`` numbers the whole table."""
    return with_running_total(rows, group, order, lit(1), into)


def with_neighbours(
    rows: DataFrame, group: Sequence[str], order: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, ``previous`` (lag) and ``next`` (lead) per group, sorted by ``order``.

    The lag and lead values are structs of the ``order`` and ``carry`` columns, and are null at the
    start and end of a group respectively.
    """
    partitioned_df = _slice(rows, group, [order])
    row_window, slice_window = _build_window_specs(group, [order])
    row_struct = struct(order, *carry)
    slice_stats_df = partitioned_df.groupBy(*group, _SLICE).agg(
        count("*").alias("_rows"),
        F.min(row_struct).alias("_first"),
        F.max(row_struct).alias("_last"),
    )
    boundaries_df = slice_stats_df.select(
        *group,
        _SLICE,
        F.sum("_rows")
        .over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
        lag("_last").over(slice_window).alias("_before"),
        lead("_first").over(slice_window).alias("_after"),
    ).filter(col("_before").isNotNull() | col("_after").isNotNull())
    return _join_slice_boundaries(partitioned_df, boundaries_df, group).select(
        *rows.columns,
        (F.row_number().over(row_window) + coalesce("_carried", lit(0))).alias(
            "position"
        ),
        coalesce(lag(row_struct).over(row_window), "_before").alias("previous"),
        coalesce(lead(row_struct).over(row_window), "_after").alias("next"),
    )


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    limit: int,
    into: str = "rank_no",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``into``.

    For small limits, Spark's window group limit optimization keeps only each task's top rows before
    the shuffle, so no task receives a whole group. Above its threshold, this falls back to
    range-partitioned row numbering.
    """
    conf = rows.sparkSession.conf
    if limit <= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        ranked_df = rows.withColumn(into, row_number)
    else:
        ranked_df = with_row_number(rows, group, order, into)
    return ranked_df.filter(col(into) <= limit)


def _slice(rows: DataFrame, group: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition the rows and materialize them, as each evaluation resamples the bounds."""
    partitioned_df = rows.repartitionByRange(*group, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    return materialize(partitioned_df, "slices")


def _build_window_specs(
    group: Sequence[str], order: SortOrder
) -> tuple[WindowSpec, WindowSpec]:
    """Return one window over the rows in a slice and one over a group's per-slice aggregates."""
    row_window = Window.partitionBy(*group, _SLICE).orderBy(*order)
    return row_window, Window.partitionBy(*group).orderBy(_SLICE)


def _join_slice_boundaries(
    partitioned_df: DataFrame, boundaries_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Repartition to one task per slice and join each slice to its boundary values.

    A boundary splits at most one group, so the broadcast ``boundaries_df`` has at most two rows
    per slice.
    """
    num_slices = get_partition_count(partitioned_df)
    boundaries_df = boundaries_df if num_slices > 1 else boundaries_df.limit(0)
    return lookup(
        partitioned_df.repartitionById(num_slices, _SLICE),
        broadcast(boundaries_df),
        [*group, _SLICE],
    )
