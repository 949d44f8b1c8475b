"""K-means clustering of items by their TF-IDF vectors, to discover topics that no rule covers.

Centroids are stored as a table with one row per term and joined to the vectors. Every term is
therefore used, however large the vocabulary, and only a few numbers per cluster are collected to
the driver.
"""

from __future__ import annotations

from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    lit,
    min_by,
    nullif,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.operators.joins import lookup, skew_aware_lookup
from newsloom.operators.keywords import (
    score_terms,
    compute_term_frequencies,
    build_vocabulary,
)
from newsloom.operators.ordering import top_per_group
from newsloom.schemas import ITEM_KEY_ID_FIRST, ITEM_KEY
from newsloom.sources.workspace import IterationState, materialize

_MAX_ITERATIONS = 100

# Stop iterating once at most this fraction of items is closer to another cluster's centroid.
_CONVERGENCE_THRESHOLD = 0.03

_EPSILON = 1e-9


class Clustering(NamedTuple):
    """Each item's ``cluster_no``, and each cluster's count of ``items`` and top-weighted ``terms``."""

    members: DataFrame
    summary: DataFrame


def cluster_items(
    items: DataFrame,
    stop_words: DataFrame,
    num_clusters: int = 8,
    num_top_terms: int = 10,
) -> Clustering:
    """Cluster the items that have at least one term. Only those items form the TF-IDF corpus."""
    vectors = materialize(_unit_vectors(items, stop_words), "vectors")
    points = vectors.groupBy("point", "entries").agg(count("*").alias("copies"))
    entries = materialize(
        points.select("point", "copies", inline("entries")), "entries"
    )
    assignments, centroids = _k_means(entries, num_clusters)
    members = lookup(vectors, assignments, "point").select(*ITEM_KEY, "cluster_no")
    return Clustering(
        members, _summarize_clusters(assignments, centroids, num_top_terms)
    )


def _unit_vectors(items: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each item's L2-normalized (term, weight) ``entries`` and their hash, ``point``."""
    term_counts = materialize(compute_term_frequencies(items, stop_words), "terms")
    vocabulary = build_vocabulary(
        term_counts, term_counts.agg(count_distinct(*ITEM_KEY)).scalar()
    )

    def normalize(entry: Column) -> Column:
        return entry.withField("weight", F.round(entry["weight"] / col("length"), 12))

    l2_norm = sqrt(aggregate("entries.weight", lit(0.0), lambda acc, x: acc + x * x))
    return (
        score_terms(term_counts, materialize(vocabulary, "vocabulary"))
        .withColumnRenamed("score", "weight")
        .groupBy(*ITEM_KEY_ID_FIRST)
        .agg(sort_array(collect_list(struct("term", "weight"))).alias("entries"))
        .withColumn("length", explode(F.array(l2_norm)))
        .select(*ITEM_KEY, transform("entries", normalize).alias("entries"))
        .withColumn("point", xxhash64("entries"))
    )


def _k_means(entries: DataFrame, num_clusters: int) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's algorithm from random points; return (point, copies, cluster_no) and centroids."""
    points = entries.select("point", "copies").distinct()
    seeds = [
        seed.point for seed in points.orderBy("point").limit(num_clusters).collect()
    ]
    assignments = points.withColumn(
        "cluster_no", _index_of(col("point"), lit(seeds or [0]))
    )
    assignment_state = IterationState("assignment")
    centroid_state = IterationState("centres")

    current_distance = get("distances", col("cluster_no"))
    min_distance = array_min("distances")
    is_stable = coalesce(current_distance <= min_distance + _EPSILON, lit(False))
    aggregations = [
        F.sum("copies").alias("size"),
        F.sum(when(is_stable, 0).otherwise(col("copies"))).alias("leaving"),
        min_by("point", struct(current_distance, "point")).alias("core"),
    ]
    for iteration in range(_MAX_ITERATIONS):
        centroids = centroid_state.advance(
            _compute_centroids(entries, assignments, max(len(seeds), 1))
        )
        assignments = assignment_state.advance(
            _with_distances(entries, assignments, centroids)
        )
        stats = assignments.groupBy("cluster_no").agg(*aggregations).collect()
        if (
            iteration
            and sum(row.leaving - _CONVERGENCE_THRESHOLD * row.size for row in stats)
            <= 0
        ):
            break
        # Prevent empty clusters: if all points would be reassigned, pin the most central one.
        pinned = [
            row.core
            for row in stats
            if row.leaving == row.size and row.cluster_no is not None
        ]
        retained_cluster = when(
            is_stable | col("point").isin(pinned), col("cluster_no")
        )
        nearest_cluster = _index_of(min_distance, col("distances"))
        assignments = assignments.withColumn(
            "cluster_no", coalesce(retained_cluster, nearest_cluster)
        )
    return assignments.select("point", "copies", "cluster_no"), centroids


def _compute_centroids(
    entries: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each term's count of ``points`` containing it and per-cluster weight ``means``."""
    sizes = dict(assignments.groupBy("cluster_no").sum("copies").collect())
    total_weight = col("weight") * col("copies")
    means = [
        F.sum(when(col("cluster_no") == cluster_no, total_weight).otherwise(0))
        / sizes.get(cluster_no, 1)
        for cluster_no in range(num_clusters)
    ]
    return (
        entries.join(assignments.select("point", "cluster_no"), "point")
        .groupBy("term")
        .agg(count("*").alias("points"), F.array(*means).alias("means"))
    )


def _with_distances(
    entries: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add each point's squared ``distances`` to the centroids, with a tiny jitter to break ties."""
    squared_norms = (
        centroids.select(posexplode("means")).groupBy("pos").agg(F.sum(F.pow("col", 2)))
    )

    def compute_distance(cluster_no: int, squared_norm: float) -> Column:
        jitter = xxhash64("point", lit(cluster_no)) * (_EPSILON / 2**66)
        return (
            1
            + squared_norm
            - 2 * F.sum(col("weight") * get("means", cluster_no))
            + jitter
        )

    distances = F.array(
        *starmap(compute_distance, sorted(squared_norms.collect()) or [(0, 0.0)])
    )
    return (
        skew_aware_lookup(entries, centroids, "term", frequency="points")
        .groupBy("point", "copies")
        .agg(distances.alias("distances"))
        .join(assignments.select("point", "cluster_no"), "point")
    )


def _index_of(value: Column, array: Column) -> Column:
    return nullif(array_position(array, value).cast("int") - 1, lit(-1))


def _summarize_clusters(
    assignments: DataFrame, centroids: DataFrame, num_top_terms: int
) -> DataFrame:
    weights = centroids.select(
        "term", posexplode("means").alias("cluster_no", "weight")
    )
    top_terms = (
        weights.filter(col("weight") > 0)
        .transform(
            top_per_group, ["cluster_no"], [desc("weight"), "term"], num_top_terms
        )
        .groupBy("cluster_no")
        .agg(sort_array(collect_list(struct("rank_no", "term")))["term"].alias("terms"))
    )
    sizes = assignments.groupBy("cluster_no").agg(F.sum("copies").alias("items"))
    return sizes.join(top_terms, "cluster_no", "left")
