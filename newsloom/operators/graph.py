"""Graph algorithms using joins and aggregations: co-occurrence, PageRank, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    when,
)

from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.sources.workspace import IterationState, materialize, get_partition_count

# Broadcast the scores of up to this many nodes (16 bytes each) to avoid shuffling the edges.
MAX_BROADCAST_NODES = 2_000_000

_TILE = 64
_STEPS_PER_WRITE = 5
_POOL = -1


def count_cooccurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the groups (``weight``) shared by each pair (``a``, ``b``) of two (group, member) tables.

    Each side of a group is hashed into small tiles, and identical tile pairs are aggregated first.
    No row or task holds a whole group, and duplicate groups are exploded into pairs only once.
    """
    left = left.toDF("group", "a")
    right = right.toDF("group", "b")
    num_tiles = ceil(count("*") / _TILE).cast("int")
    tile_counts = left.groupBy("group").agg(num_tiles.alias("a_tiles"))
    tile_counts = tile_counts.join(
        right.groupBy("group").agg(num_tiles.alias("b_tiles")), "group"
    )

    def build_tiles(members: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_id = pmod(F.hash(side), col(f"{side}_tiles")).alias(f"{side}_tile")
        other_tile_ids = explode(sequence(lit(0), col(f"{other_side}_tiles") - 1))
        return (
            lookup(members, tile_counts, "group", "inner")
            .groupBy("group", tile_id, f"{other_side}_tiles")
            .agg(sort_array(collect_list(side)).alias(side))
            .withColumn(f"{other_side}_tile", other_tile_ids)
        )

    return (
        build_tiles(left, "a", "b")
        .join(build_tiles(right, "b", "a"), ["group", "a_tile", "b_tile"])
        .groupBy("a", "b")
        .count()
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("weight"))
    )


def rank_members(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank (``member``, ``score``), treating groups as cliques without expanding pairs.

    ``memberships`` has non-negative integer ``group`` and ``member`` ids and a group ``size`` of at
    least two. Members contribute to their groups and receive the group totals. To cancel its own
    contributions, each member also gets a singleton group with a negative weight.
    """
    group, member = col("group"), col("member")
    member_weights = memberships.groupBy(member).agg(
        (1 / F.sum(col("size") - 1)).alias("pays"), (-count("*")).alias("receives")
    )
    group_edges = lookup(
        memberships.select(group, member), member_weights.drop("receives"), "member"
    )
    self_edges = member_weights.withColumn("group", -1 - member)
    edges = materialize(
        group_edges.withColumn("receives", lit(1)).unionByName(self_edges), "links"
    )
    member_count, group_count = edges.agg(
        count_if(group < 0), count_distinct(group)
    ).first()
    uniform_score = 1 / max(member_count, 1)

    def join_edges(values: DataFrame, join_key: str, row_count: int) -> DataFrame:
        # Each iteration creates its own broadcast, so the limit applies to their combined size.
        if row_count * iterations <= MAX_BROADCAST_NODES:
            return edges.join(broadcast(values), join_key)
        return lookup(edges, values.hint("merge"), join_key, "inner")

    contribution_sum = F.sum(col("score") * col("pays")).alias("paid")
    score = (1 - damping) * uniform_score + damping * F.sum(
        col("paid") * col("receives")
    )
    state = IterationState("rank")
    scores = edges.filter(group < 0).select(member, lit(uniform_score).alias("score"))
    for step in range(1, iterations + 1):
        group_totals = (
            join_edges(scores, "member", member_count)
            .groupBy(group)
            .agg(contribution_sum)
        )
        scores = (
            join_edges(group_totals, "group", group_count)
            .groupBy(member)
            .agg(score.alias("score"))
        )
        if step % 2 == 0:
            scores = state.advance(scores)
    return scores


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add the weighted PageRank ``score`` to ``nodes`` (node), given edges (src, dst, weight).

    Uniformly distributed mass (teleportation and dangling nodes) is held by a virtual pool node,
    whose transition probabilities are the average over all nodes. Each iteration is then one join
    and one aggregation on integer keys, with no global sum to collect.
    """
    indexed_nodes = materialize(
        nodes.withColumn("number", monotonically_increasing_id()), "nodes"
    )
    node_count = max(indexed_nodes.count(), 1)
    edges = materialize(_index_edges(edges, indexed_nodes), "edges")
    transitions = _build_transition_matrix(indexed_nodes, edges, node_count)
    can_broadcast = node_count <= MAX_BROADCAST_NODES
    if can_broadcast:
        # Partition by dst to avoid further shuffles. Each dst has at most one row per node.
        transitions = transitions.repartition(get_partition_count(edges), "dst").cache()
    else:
        transitions = materialize(transitions, "moves")
    incoming_mass = damping * F.sum(col("share") * col("mass"))
    teleport_mass = when(col("dst") == _POOL, 1 - damping).otherwise(0.0)

    mass = (
        nodes.sparkSession.range(_POOL, _POOL + 1)
        .select("id", lit(1.0))
        .toDF("src", "mass")
    )
    state = IterationState("rank")
    for step in range(1, iterations + 1):
        if can_broadcast:
            contributions = transitions.join(broadcast(mass), "src")
        else:
            contributions = lookup(transitions, mass, "src", "inner")
        mass = (
            contributions.groupBy("dst")
            .agg(incoming_mass + teleport_mass)
            .toDF("src", "mass")
        )
        if step % _STEPS_PER_WRITE == 0 or step == iterations:
            mass = state.advance(mass)
    transitions.unpersist()
    pool_mass = mass.filter(col("src") == _POOL).select("mass").scalar()
    score = coalesce("mass", lit(0.0)) + pool_mass / node_count
    scored = indexed_nodes.join(mass.toDF("number", "mass"), "number", "left")
    return scored.select(*nodes.columns, score.alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), map each non-root ``node`` to ``root``, its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain takes logarithmically many passes, not one per edge.
    """
    state = IterationState("components")
    pointers = state.advance(_orient_edges(edges))
    while not _is_star_forest(pointers):
        pointers = state.advance(_small_star(_large_star(pointers)))
    return pointers


def _index_edges(edges: DataFrame, indexed_nodes: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        node_ids = broadcast_if_small(
            indexed_nodes.select(col("node").alias(endpoint), "number")
        )
        edges = (
            lookup(edges, node_ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("number", endpoint)
        )
    return edges


def _build_transition_matrix(
    indexed_nodes: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Return transition probabilities (``share``) from ``src`` to ``dst``, including the pool node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    edge_transitions = lookup(edges, out_weights, "src").select(
        "src", "dst", (col("weight") / col("total")).alias("share")
    )
    pool_id = lit(_POOL).cast("long")
    dangling_transitions = (
        indexed_nodes.select(col("number").alias("src"))
        .join(out_weights, "src", "left")
        .select(
            "src",
            pool_id.alias("dst"),
            col("total").isNull().cast("double").alias("share"),
        )
    )
    node_transitions = edge_transitions.unionByName(dangling_transitions)
    mean_probability = (F.sum("share") / node_count).alias("share")
    pool_transitions = node_transitions.groupBy("dst").agg(
        pool_id.alias("src"), mean_probability
    )
    return node_transitions.filter(col("share") > 0).unionByName(pool_transitions)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger (node) to smaller (root), dropping self-loops and duplicates."""
    a, b = edges.columns
    oriented = edges.select(greatest(a, b).alias("node"), least(a, b).alias("root"))
    return oriented.filter(col("node") != col("root")).distinct()


def _get_min_roots(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _get_min_roots(pointers).withColumnRenamed("node", "root")
    new_root = coalesce("lowest", "root").alias("root")
    return lookup(pointers, min_roots, "root").select("node", new_root)


def _small_star(pointers: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min_root = lookup(pointers, _get_min_roots(pointers), "node")
    return with_min_root.select(
        new_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every ``node`` points to exactly one root and is not itself a root."""
    endpoints = pointers.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("uses")
    )
    return degrees.filter(col("points") & (col("uses") > 1)).isEmpty()
