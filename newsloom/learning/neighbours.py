"""Approximate nearest neighbour search over sparse vectors by dot product, with measured recall.

A vector's signature is a few weighted MinHashes over all its terms, so similar vectors tend to
share a prefix (Bawa et al., "LSH Forest", 2005). Vectors are sorted by signature and compared in
fixed-size blocks. A skewed bucket is thus split into several blocks without dropping vectors, and
the per-vector cost of an ordering is independent of corpus size. Each ordering shuffles every
vector, so vectors stay packed during the shuffle and are only unpacked inside the tasks.

Orderings are added until a sample of probe vectors reaches the target recall, measured against a
brute-force comparison of the probes with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    posexplode,
    xxhash64,
)

from newsloom.learning.block_products import find_top_k_neighbours, signatures
from newsloom.learning.packed_vectors import TermWeights, unpack_vectors
from newsloom.operators.ordering import SortOrder, top_per_group
from newsloom.sources.workspace import IterationState, materialize, staged

_PAIR_SCHEMA = "key long, other long, product double, cosine double"
_PACKED_COLUMNS = ("key", "packed", "norm")
_EPSILON = 1e-10


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each vector's top ``limit`` neighbours with a dot product of at least ``floor``.

    All dot products are exact. Each iteration adds ``orderings`` orderings, and the search stops
    once it reaches the target ``recall`` on ``probes`` vectors sampled by key hash.
    """

    limit: int = 5
    floor: float = 0.5
    recall: float = 0.96
    probes: int = 1_000
    orderings: int = 8
    block_size: int = 384

    def run(self, vectors: DataFrame, weights: TermWeights) -> DataFrame:
        """Return neighbour pairs with columns ``key``, ``other``, ``product`` and ``cosine``.

        ``vectors`` must have a unique integer ``key``, ``packed`` terms, their 64-bit ``hashes`` in
        the same order, and a ``norm`` that scales their ``weights`` to a length of at most 1.
        """
        if not 0 <= self.recall <= 1:
            raise ValueError("recall is a share from 0 to 1")
        vectors = vectors.select(*_PACKED_COLUMNS, "hashes")
        num_partitions = int(
            vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        vectors = materialize(vectors.repartition(num_partitions, "key"), "vectors")
        ground_truth = materialize(
            self._ideal_lists(vectors.select(*_PACKED_COLUMNS), weights), "probes"
        )
        state, neighbours = IterationState("pairs"), None
        for seed in count():
            with staged(
                self._signed(vectors, weights, seed), "signed"
            ) as hashed_vectors:
                candidates = self._compare(
                    _sort_by_signature(hashed_vectors, seed, num_partitions), weights
                )
                neighbours = state.advance(
                    self._best(
                        candidates
                        if neighbours is None
                        else neighbours.union(candidates)
                    )
                )
            if self._is_enough(neighbours, ground_truth):
                return neighbours

    def _signed(self, vectors: DataFrame, weights: TermWeights, seed: int) -> DataFrame:
        num_orderings = self.orderings

        @arrow_udf("array<long>")
        def compute_signatures(
            hashes: pa.Array, packed: pa.Array, norms: pa.Array
        ) -> pa.Array:
            return signatures(
                hashes,
                unpack_vectors(packed, norms, weights)["weights"],
                num_orderings,
                seed,
            )

        return vectors.select(
            *_PACKED_COLUMNS,
            compute_signatures("hashes", "packed", "norm").alias("signatures"),
        )

    def _ideal_lists(self, vectors: DataFrame, weights: TermWeights) -> DataFrame:
        """Compute the exact top-k ground truth for each probe that has neighbours.

        ``entries`` is the number of neighbours and ``last`` is their lowest dot product.
        """
        probes = vectors.orderBy(xxhash64("key")).limit(self.probes).toArrow()
        batches = [
            _unpack_batch(batch, weights)
            for batch in probes.combine_chunks().to_batches()
        ]
        broadcast_probes = vectors.sparkSession.sparkContext.broadcast(batches)
        pairs = self._compare(vectors, weights, broadcast_probes)
        top_pairs = top_per_group(pairs, ["key"], _order_by_product_desc(), self.limit)
        probe_stats = top_pairs.groupBy("key").agg(F.count("*"), F.min("product"))
        return probe_stats.toDF("key", "entries", "last")

    def _is_enough(self, neighbours: DataFrame, ground_truth: DataFrame) -> bool:
        probe_pairs = neighbours.join(broadcast(ground_truth), "key")
        num_hits = probe_pairs.filter(col("product") >= col("last") - _EPSILON).count()
        return num_hits >= self.recall * (
            ground_truth.agg(F.sum("entries")).first()[0] or 0
        )

    def _compare(
        self, vectors: DataFrame, weights: TermWeights, probes: Broadcast | None = None
    ) -> DataFrame:
        """Search each block of consecutive rows for the top neighbours of its rows or the probes."""
        block_size = self.block_size
        limit = self.limit
        min_product = self.floor - _EPSILON

        def search_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed_batch in batches:
                batch = _unpack_batch(packed_batch, weights)
                for start in range(0, batch.num_rows, block_size):
                    block = batch.slice(start, block_size)
                    yield find_top_k_neighbours(
                        probes.value[0] if probes else block, block, limit, min_product
                    )

        return vectors.mapInArrow(search_blocks, _PAIR_SCHEMA)

    def _best(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate pairs and keep the top ``limit`` for each vector."""
        distinct_pairs = pairs.repartition("key").dropDuplicates(["key", "other"])
        return top_per_group(
            distinct_pairs, ["key"], _order_by_product_desc(), self.limit
        ).drop("rank_no")


def _sort_by_signature(
    hashed_vectors: DataFrame, seed: int, num_partitions: int
) -> DataFrame:
    """Emit each vector once per ordering, sorted by signature with a seeded hash as tiebreaker."""
    sort_keys = ["ordering", "signature", F.hash(lit(seed), "ordering", "key")]
    return (
        hashed_vectors.select(
            *_PACKED_COLUMNS, posexplode("signatures").alias("ordering", "signature")
        )
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*_PACKED_COLUMNS)
    )


def _unpack_batch(batch: pa.RecordBatch, weights: TermWeights) -> pa.RecordBatch:
    return unpack_vectors(batch["packed"], batch["norm"], weights).append_column(
        "key", batch["key"]
    )


def _order_by_product_desc() -> SortOrder:
    return [desc("product"), "other"]
