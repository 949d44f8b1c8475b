"""Test related-item search against a brute-force cosine similarity matrix."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newsloom.learning.neighbours import NeighbourSearch
from newsloom.learning.packed_vectors import TermWeights, pack, unpack_vectors
from newsloom.learning.related import find_related_items
from newsloom.operators.folding import normalize_item_summaries
from newsloom.plans import models
from newsloom.plans.common_sql import ITEMS
from newsloom.sources.warehouse import ParquetDataset
from tests.awkward_data import record
from tests.support import (
    run_sql,
    extract_terms,
    traffic,
    build_tfidf_matrix,
    write_tables,
)


def recall(data_dir, related_df):
    """Validate each related-item pair and return recall against the exact top-5 neighbours."""
    stop_words = {row["word"] for row in run_sql(data_dir, "FROM stop_words")}
    items = run_sql(data_dir, f"WITH {ITEMS} SELECT feed, id, summary FROM items")
    index_by_key = {(item["feed"], item["id"]): n for n, item in enumerate(items)}
    vectors = build_tfidf_matrix(
        [extract_terms(item["summary"], stop_words) for item in items]
    )
    similarity_matrix = vectors @ vectors.T - 2 * np.eye(len(items))
    top_scores = [
        sorted(row[row >= 0.5], reverse=True)[:5] for row in similarity_matrix
    ]

    rows = related_df.collect()
    actual = {
        (index_by_key[row[:2]], index_by_key[row[2:4]]): row.similarity for row in rows
    }
    assert len(actual) == len(rows)
    assert all(count <= 5 for count in Counter(item for item, _ in actual).values())
    for pair, similarity in actual.items():
        assert similarity >= 0.5 and similarity == pytest.approx(
            similarity_matrix[pair], abs=1e-9
        )
    true_positives = sum(
        score >= min(top_scores[item], default=2) - 1e-9
        for (item, _), score in actual.items()
    )
    expected_count = sum(map(len, top_scores))
    return true_positives / expected_count if expected_count else 1


def test_full_recall_when_every_vector_is_a_probe(spark, data_dir):
    dataset = ParquetDataset(spark, data_dir)
    search = NeighbourSearch(recall=1, probes=10_000)
    items_df = normalize_item_summaries(dataset.read("feed_records"))
    assert (
        recall(
            data_dir, find_related_items(items_df, dataset.read("stop_words"), search)
        )
        == 1
    )


def test_default_search_has_high_recall(spark, sample_dir):
    assert recall(sample_dir, models.related_items(spark, sample_dir)) >= 0.95


def test_full_recall_with_frequent_terms_and_many_duplicates(spark, tmp_path):
    rng = random.Random(7)
    summaries = [
        " ".join(f"w{rng.randrange(12)}" for _ in range(5)) for _ in range(150)
    ]
    summaries += (
        ["w1 w2 w3"] * 60
        + [f"w1 w2 w3 w4 w5 w6 own{n}" for n in range(30)]
        + [None, ""]
    )
    records = [record(n, n, summary) for n, summary in enumerate(summaries)]
    dataset = ParquetDataset(spark, write_tables(tmp_path, feed_records=records))
    search = NeighbourSearch(recall=1, block_size=16)
    items_df = normalize_item_summaries(dataset.read("feed_records"))
    assert (
        recall(
            dataset.folder,
            find_related_items(items_df, dataset.read("stop_words"), search),
        )
        == 1
    )


def test_packing_preserves_terms_and_weights():
    term_ids = [[1], [127, 255, 16_639, 2**40], [128, 129]]
    term_counts = [[300], [1, 2, 1, 3], [1, 1]]
    packed = pack(pa.array([[9], *term_ids])[1:], pa.array([[1], *term_counts])[1:])
    weights = TermWeights(np.array([1, 129]), np.array([3.0, 4.0]))
    unpacked = unpack_vectors(packed, pa.array([900.0, 1.0, 10.0]), weights).to_pydict()
    assert unpacked["terms"] == term_ids
    assert unpacked["weights"] == [[1], [3, 8, 4, 12], [0.3, 0.4]]
    assert unpacked["length"] == pytest.approx([1, 233**0.5, 0.5])


def test_each_ordering_shuffles_under_four_bytes_per_term(spark, tmp_path):
    rng = random.Random(8)
    summaries = [
        " ".join(f"w{n}" for n in rng.sample(range(5_000), 100)) for _ in range(500)
    ]
    records = [record(n, n, summary) for n, summary in enumerate(summaries)]
    dataset = ParquetDataset(spark, write_tables(tmp_path, feed_records=records))
    items_df = normalize_item_summaries(dataset.read("feed_records"))
    search = NeighbourSearch(orderings=32)
    with traffic(spark) as metrics:
        assert find_related_items(
            items_df, dataset.read("stop_words"), search
        ).isEmpty()
    assert 0 < metrics["shuffled"] < 4 * search.orderings * 500 * 100
