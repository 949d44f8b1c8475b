"""Find each item's most similar items by the TF-IDF cosine similarity of their summaries.

Items that are identical, or differ only in terms that no other item uses, form a duplicate group.
Only one representative per group is searched, so a summary reprinted a billion times is still one
vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from newsloom.learning.neighbours import NeighbourSearch
from newsloom.learning.packed_vectors import TermWeights, pack
from newsloom.operators.joins import lookup, salted_lookup
from newsloom.operators.keywords import (
    score_terms,
    compute_term_frequencies,
    build_vocabulary,
)
from newsloom.operators.ordering import top_per_group, with_row_number
from newsloom.schemas import ITEM_KEY_ID_FIRST, ITEM_KEY
from newsloom.sources.workspace import materialize


def find_related_items(
    items: DataFrame, stop_words: DataFrame, search: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Return each item's top matches as feed, id, related_feed, related_id and exact ``similarity``.

    The similarity of two items is the cosine of their duplicate groups times each item's vector
    ``length``. A group's longest vectors are therefore its best matches for any item, and searching
    with the longest one finds the matches of the whole group.
    """
    term_freqs = materialize(compute_term_frequencies(items, stop_words), "terms")
    vocabulary = build_vocabulary(term_freqs, items.agg(count("*")).scalar())
    vocabulary = with_row_number(vocabulary, [], [desc("items"), "term"], "number")
    vocabulary = materialize(vocabulary, "vocabulary")
    vectors = materialize(_build_vectors(term_freqs, vocabulary), "vectors")
    by_length_desc = [desc("length"), "item"]
    representatives = top_per_group(vectors, ["key"], by_length_desc, 1)
    # Keep one extra candidate, because an item can match itself within its own group.
    candidate_limit = search.limit + 1
    top_members = top_per_group(vectors, ["key"], by_length_desc, candidate_limit)
    self_pairs = (
        vectors.select("key")
        .distinct()
        .selectExpr("key", "key AS other", "1D AS cosine")
    )
    neighbours = search.run(representatives, _compute_idf_weights(vocabulary))
    group_pairs = neighbours.drop("product").unionByName(self_pairs)

    candidate = struct((col("cosine") * col("length")).alias("value"), "item")
    candidates = (
        lookup(
            group_pairs,
            top_members.select(col("key").alias("other"), "item", "length"),
            "other",
        )
        .groupBy("key")
        .agg(
            F.slice(
                sort_array(collect_list(candidate), asc=False), 1, candidate_limit
            ).alias("offers")
        )
    )
    other_candidates = F.filter("offers", lambda x: x["item"] != col("item"))
    return (
        salted_lookup(vectors.select("item", "key", "length"), candidates, "key")
        .withColumn("partner", explode(F.slice(other_candidates, 1, search.limit)))
        .select(
            "item.*",
            col("partner.item.feed").alias("related_feed"),
            col("partner.item.id").alias("related_id"),
            F.round(col("partner.value") * col("length"), 12).alias("similarity"),
        )
        .filter(col("similarity") >= search.floor)
    )


def _compute_idf_weights(vocabulary: DataFrame) -> TermWeights:
    """Collect IDF weights as one term ID range per distinct document frequency.

    Term IDs must be ordered by frequency. There are at most sqrt(2 * corpus word count) ranges.
    """
    idf_ranges = (
        vocabulary.groupBy("idf")
        .agg(F.min("number").alias("start"))
        .toArrow()
        .sort_by("start")
    )
    return TermWeights(idf_ranges["start"].to_numpy(), idf_ranges["idf"].to_numpy())


def _build_vectors(term_freqs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build each item's unit vector, drop its unique terms and add its duplicate group ``key``.

    Terms and duplicate groups are identified by 64-bit hashes.
    """
    is_shared = col("items") > 1
    entry = struct("number", xxhash64("term").alias("term"), "tf")
    sorted_by_hash = sort_array(arrays_zip("shared.term", "shared.tf"))
    squared_score = col("score") * col("score")
    return (
        score_terms(term_freqs, vocabulary)
        .groupBy(*ITEM_KEY_ID_FIRST)
        .agg(
            sort_array(collect_list(when(is_shared, entry))).alias("shared"),
            sqrt(F.sum(when(is_shared, squared_score))).alias("shared_norm"),
            sqrt(F.sum(squared_score)).alias("norm"),
        )
        .filter(col("shared_norm").isNotNull())
        .select(
            struct(*ITEM_KEY).alias("item"),
            xxhash64(sorted_by_hash["term"], sorted_by_hash["tf"]).alias("key"),
            arrow_udf(pack, "binary")("shared.number", "shared.tf").alias("packed"),
            col("shared.term").alias("hashes"),
            "norm",
            (col("shared_norm") / col("norm")).alias("length"),
        )
    )
