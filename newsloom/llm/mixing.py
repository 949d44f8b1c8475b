"""Weighted source mixing with token budgets allocated over a domain-language-source hierarchy.

Each node splits its budget among its children by weight. Budget beyond a child's capacity is
redistributed to its siblings, and moves up the tree only when all siblings are at capacity. Each
leaf then fills its budget with a prefix of its sequence of epochs, each in seeded random order.

Sorting is only needed to find each leaf's cutoff, and uses just ids and lengths. Full documents
are then filtered against their leaf's cutoff in place. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.documents import WORD_PATTERN, doc_id, text_or_empty
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.operators.ordering import with_running_total
from newsloom.sources.workspace import materialize

LEVELS = ("domain", "lang", "source")
ANY = "*"

# Up to this many leaves, one task sorts a node's children; above it, balanced partitions are used.
MAX_WINDOW_LEAVES = 100_000

# Shares are summed as decimals so that the result does not depend on partitioning.
_SHARE = "decimal(26, 9)"
_ADDED = ("epoch", "n_tokens", "tokens_taken")


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a corpus.

    ``weights`` maps node paths, such as ``("news",)`` or ``(ANY, "en")``, to weights relative to
    siblings. The matching path with the fewest ``ANY`` wildcards takes precedence, unmatched nodes
    default to 1, and 0 excludes a node. The total budget is ``tokens`` if set, otherwise ``share``
    times the corpus token count. No document is sampled more than ``max_epochs`` times, even if
    that leaves the budget unmet.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.tokens or 0, self.share, self.max_epochs, *self.weights.values())
            < 0
        ):
            raise ValueError("weights, totals and epochs cannot be negative")
        if not all(1 <= len(path) <= len(LEVELS) for path in self.weights):
            raise ValueError(
                f"a path names up to one node on each of the levels {LEVELS}"
            )

    def weight(self, depth: int) -> Column:
        """Return the weight of each row's node at the given 1-based depth."""
        paths = [path for path in self.weights if len(path) == depth]
        weight_exprs = []
        for path in sorted(paths, key=lambda path: path.count(ANY)):
            matches_path = lit(True)
            for level, name in zip(LEVELS, path):
                matches_path &= lit(name == ANY) | col(level).eqNullSafe(name)
            weight_exprs.append(when(matches_path, float(self.weights[path])))
        return coalesce(*weight_exprs, lit(1.0))


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    domain: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per draw, adding ``epoch`` (0-based), ``n_tokens`` and ``tokens_taken``.

    ``domain`` defaults to the column of that name, and ``tokens`` to the word count. Every draw
    takes a full document except each leaf's last, whose ``tokens_taken`` meets the budget exactly.

    Null domains, languages, sources and ids are treated as regular values. Null and empty texts
    have no tokens and are never sampled; long texts are counted in full. Rows with the same id in a
    leaf all count, are sampled together, and split a final draw evenly, rounded up. Empty input
    returns no rows. Extra columns are preserved unless overwritten by one of the three added ones.
    """
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED
    ]
    return _compute_draws(docs, mixture, domain, tokens).select(
        *passthrough_cols, *_ADDED
    )


def sample_documents(
    docs: DataFrame,
    mixture: Mixture,
    domain: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the same sample as ``mix_sources``, as full documents with only the input columns."""
    return _compute_draws(docs, mixture, domain, tokens).select("row.*")


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the ``budget`` in tokens to leaves (domain, lang, source, available)."""
    num_leaves, available_tokens = leaves.agg(count("*"), F.sum("available")).first()
    total_budget = (
        round(mixture.share * (available_tokens or 0))
        if mixture.tokens is None
        else mixture.tokens
    )
    running_total_fn = (
        _with_window_total if num_leaves <= MAX_WINDOW_LEAVES else with_running_total
    )
    depths = range(1, len(LEVELS) + 1)
    is_eligible = (least(*map(mixture.weight, depths)) > 0) & (col("available") > 0)
    capacity = (F.sum("available") * mixture.max_epochs).alias("capacity")

    budgets = None
    for depth in depths:
        nodes = leaves.filter(is_eligible).groupBy(*LEVELS[:depth]).agg(capacity)
        if budgets is None:
            nodes = nodes.withColumn("budget", lit(total_budget))
        else:
            nodes = lookup(nodes, budgets, LEVELS[: depth - 1], "inner")
        nodes = nodes.withColumn("weight", mixture.weight(depth))
        budgets = _allocate_sibling_budgets(nodes, depth, running_total_fn)
    return lookup(leaves, budgets, LEVELS).fillna(0, "budget")


def _allocate_sibling_budgets(
    nodes: DataFrame, depth: int, running_total_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Split each parent's ``budget`` among its children by weighted water-filling.

    Siblings saturate in order of capacity per unit weight. Assuming that all siblings before a node
    are saturated gives a candidate water level for the rest, and the highest candidate is the true
    level. Rounding the running total of the shares preserves their sum.
    """
    parent_keys = ["depth", *LEVELS[: depth - 1]]
    sort_keys = [col("capacity") / col("weight"), col(LEVELS[depth - 1])]
    remaining_budget = col("budget") - col("filled") + col("capacity")
    water_levels = (
        nodes.withColumn("depth", lit(depth))
        .transform(running_total_fn, parent_keys, sort_keys, col("capacity"), "filled")
        .transform(
            running_total_fn,
            parent_keys,
            [key.desc() for key in sort_keys],
            col("weight"),
            "sharing",
        )
        .withColumn("level", remaining_budget / col("sharing"))
    )
    water_levels = materialize(water_levels, "levels")
    max_levels = water_levels.groupBy(*parent_keys).agg(F.max("level").alias("highest"))
    share = least("capacity", col("highest") * col("weight")).cast(_SHARE)
    budget = F.round("through") - F.round(col("through") - share)
    return (
        lookup(water_levels, max_levels, parent_keys, "inner")
        .transform(running_total_fn, parent_keys, sort_keys, share, "through")
        .select(*LEVELS[:depth], budget.cast("long").alias("budget"))
    )


def _with_window_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: Column,
    into: str,
) -> DataFrame:
    """Add a running total in fewer jobs than ``with_running_total``, for small groups only."""
    ordered_window = Window.partitionBy(*group).orderBy(*order)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumn(into, F.sum(value).over(cumulative_window))


def _compute_draws(
    docs: DataFrame, mixture: Mixture, domain: Column | None, tokens: Column | None
) -> DataFrame:
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        doc_id(),
        (col("domain") if domain is None else domain).alias("domain"),
        "lang",
        "source",
        greatest(tokens, lit(0)).cast("long").alias("n_tokens"),
    )
    cutoffs = _compute_epoch_cutoffs(
        materialize(keyed_docs.drop("row"), "lengths"), mixture
    )

    sort_key = _sampling_sort_key(mixture)
    epoch = col("epoch")
    num_draws = col("full_epochs") + when(sort_key <= col("last_turn"), 1).otherwise(0)
    num_draws = when(col("n_tokens") > 0, num_draws).otherwise(0).cast("int")
    is_last_draw = (epoch == col("full_epochs")) & (sort_key == col("last_turn"))
    return (
        lookup(keyed_docs, broadcast_if_small(cutoffs), LEVELS, "inner")
        .select(
            "*", posexplode(array_repeat(lit(0), num_draws)).alias("epoch", "unused")
        )
        .withColumn(
            "tokens_taken", least("n_tokens", when(is_last_draw, col("last_tokens")))
        )
    )


def _compute_epoch_cutoffs(lengths: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``full_epochs`` and partial-epoch cutoff (``last_turn``, ``last_tokens``).

    Running totals use balanced partitions, so this scales even if a leaf holds most of the corpus.
    """
    leaves = lengths.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available"))
    epoch_plan = (
        allocate_leaf_budgets(materialize(leaves, "leaves"), mixture)
        .filter(col("budget") > 0)
        .selectExpr(
            *LEVELS, "budget div available AS full_epochs", "budget % available AS rest"
        )
    )
    epoch_plan = materialize(epoch_plan, "budgets")
    tokens_by_sort_key = (
        lookup(
            lengths,
            broadcast_if_small(epoch_plan.filter(col("rest") > 0)),
            LEVELS,
            "inner",
        )
        .groupBy(*LEVELS, "rest", _sampling_sort_key(mixture).alias("last_turn"))
        .agg(F.sum("n_tokens").alias("n_tokens"), count("*").alias("copies"))
    )
    running_totals = with_running_total(
        tokens_by_sort_key, LEVELS, ["last_turn"], col("n_tokens"), "through"
    )
    remaining_tokens = col("rest") - col("through") + col("n_tokens")
    cutoffs = running_totals.filter(
        remaining_tokens.between(1, col("n_tokens"))
    ).select(
        *LEVELS,
        "last_turn",
        ceil(remaining_tokens / col("copies")).alias("last_tokens"),
    )
    return materialize(lookup(epoch_plan, cutoffs, LEVELS), "cuts")


def _sampling_sort_key(mixture: Mixture) -> Column:
    """Return the seeded hash that orders documents within their leaf's final, partial epoch."""
    return xxhash64(lit(mixture.seed), "full_epochs", "doc_id")
