"""Test topic prediction, clustering and rule suggestions against held-out labels and brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from newsloom.plans import models
from newsloom.plans.common_sql import CLASSIFIED, ITEMS, build_ascii_fold_cte
from newsloom.sources.table import read_published
from tests.awkward_data import make_fact_row, record
from tests.support import (
    run_sql,
    extract_terms,
    collect_sorted_tuples,
    build_tfidf_matrix,
    write_tables,
)


def test_title_model_beats_majority_baseline_on_held_out_facts(
    spark, sample_dir, tmp_path
):
    rows = models.predict_topic_from_title(spark, sample_dir, str(tmp_path)).collect()
    held_out = [row for row in rows if row.topic_id is not None]
    topic_counts = Counter(row.topic_id for row in held_out)
    correct_counts = Counter(
        row.topic_id for row in held_out if row.predicted_topic_id == row.topic_id
    )
    assert all(row.id % 5 == 0 for row in held_out)
    assert correct_counts.total() - max(topic_counts.values()) >= 0.15 * len(held_out)
    report = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/title_model_accuracy")
    )
    assert report == [
        (t, n, pytest.approx(correct_counts[t] / n))
        for t, n in sorted(topic_counts.items())
    ]


def test_predictions_depend_only_on_title_and_training_labels(spark, tmp_path):
    train_rows = [(1, 1, "Rocket up"), (2, 1, "Rocket down"), (3, 1, None)]
    train_rows += [(4, 2, "Radio link"), (6, 2, "Radio link")]
    test_rows = [(5, 3, " RADIO LINK  "), (10, 3, "radio link"), (-15, 2, "rocket")]
    test_rows += [(7, None, None), (8, 99, "")]
    facts = [
        make_fact_row(n, topic_id=topic, title=title)
        for n, topic, title in train_rows + test_rows
    ]
    data_dir = write_tables(
        tmp_path, fact_blog=facts, dim_topic=[(1, "a"), (2, "b"), (3, None)]
    )
    result_df = models.predict_topic_from_title(spark, data_dir).drop("feed")
    assert collect_sorted_tuples(result_df) == [
        (-15, 2, 1),
        (5, 3, 2),
        (7, None, 1),
        (8, None, 1),
        (10, 3, 2),
    ]


def test_prediction_is_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fact_blog=[make_fact_row(5)], dim_topic=[(1, "a")]
    )
    assert collect_sorted_tuples(models.predict_topic_from_title(spark, data_dir)) == [
        ("blogs", 5, 1, None)
    ]


def test_items_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    stop_words = {row["word"] for row in run_sql(data_dir, "FROM stop_words")}
    items = run_sql(
        data_dir,
        f"WITH {ITEMS}, {build_ascii_fold_cte('items')}, {CLASSIFIED} FROM classified",
    )
    corpus = {
        (item["feed"], item["id"]): terms
        for item in items
        if item["rule_no"] is None
        and (terms := extract_terms(item["summary"], stop_words))
    }
    members = collect_sorted_tuples(
        models.cluster_unclassified_items(spark, data_dir, str(tmp_path))
    )
    assert [member[:2] for member in members] == sorted(corpus)
    labels = np.array([member[2] for member in members])
    summary = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/cluster_summary")
    )
    assert {cluster: size for cluster, size, terms in summary if terms} == Counter(
        labels
    )
    assert len(summary) == 8 or len(corpus) < 100

    vectors = build_tfidf_matrix([corpus[key] for key in sorted(corpus)])
    centroids = {label: vectors[labels == label].mean(axis=0) for label in set(labels)}
    misassigned = [
        np.linalg.norm(vector - centroids[label]) - 1e-9
        > min(np.linalg.norm(vector - centroid) for centroid in centroids.values())
        for vector, label in zip(vectors, labels)
    ]
    assert sum(misassigned) <= 0.05 * len(members)


def test_many_duplicates_share_one_cluster_and_no_cluster_is_empty(spark, tmp_path):
    summaries = [f"w{n} w{n % 7} w{n % 11}" for n in range(110)] + ["same words"] * 900
    records = [record(n, n, summary) for n, summary in enumerate(summaries)]
    result_df = models.cluster_unclassified_items(
        spark, write_tables(tmp_path, feed_records=records)
    )
    labels = [
        label for _, label in collect_sorted_tuples(result_df, "id", "cluster_no")
    ]
    assert set(labels) == set(range(8)) and len(set(labels[110:])) == 1


def test_clustering_retains_rare_terms_in_large_vocabulary(spark, tmp_path):
    summaries = [" ".join(f"w{n}" for n in range(33_000))] * 2 + [
        f"a{n} b{n}" for n in range(200)
    ]
    records = [record(n, n, summary) for n, summary in enumerate(summaries)]
    result_df = models.cluster_unclassified_items(
        spark, write_tables(tmp_path, feed_records=records)
    )
    cluster_sizes = Counter(label for _, _, label in result_df.collect())
    assert cluster_sizes.keys() == set(range(8)) and cluster_sizes.total() == 202


def test_rule_term_with_single_occurrence_yields_suggestions(spark, tmp_path):
    summaries = [
        "pad1 rocket pad2",
        "pad1 booster pad2",
        *(f"x{n} y{n}" for n in range(40)),
    ]
    records = [record(n, n, summary) for n, summary in enumerate(summaries)]
    data_dir = write_tables(
        tmp_path, feed_records=records, topic_rules=[(1, "rocket", "Launches")]
    )
    result_df = models.suggest_rule_terms(spark, data_dir, min_items=1)
    assert collect_sorted_tuples(result_df, "topic", "term") == [
        ("Launches", "booster")
    ]


def test_suggests_words_with_similar_context_to_rule_terms(spark, tmp_path):
    """'booster' and 'relay' never co-occur with their topics' rule terms, but share their context words."""
    rng = random.Random(6)

    def make_summary(target_words, context_prefix):
        context_words = [f"{context_prefix}{rng.randrange(12)}" for _ in range(4)]
        return " the ".join(
            [*context_words[:2], rng.choice(target_words), *context_words[2:]]
        )

    summaries = [
        make_summary(["rocket", "rockets", "booster", "Vondel"], "pad")
        for _ in range(120)
    ]
    summaries += [make_summary(["satellite", "relay"], "band") for _ in range(120)]
    summaries += [None, "", "the", "宇宙"]
    data_dir = write_tables(
        tmp_path,
        feed_records=[record(n, n, text) for n, text in enumerate(summaries)] * 2,
        topic_rules=[
            (1, "rocket", "Launches"),
            (2, "satellite", "Networks"),
            (3, "ufo", "Unseen"),
        ],
        stop_words=[("the",)],
    )
    result_df = models.suggest_rule_terms(spark, data_dir)
    term_counts = Counter(word for text in summaries for word in extract_terms(text))
    assert collect_sorted_tuples(
        result_df, "topic", "rank_no", "term", "items", "unclassified_items"
    ) == [
        ("Launches", 1, "booster", term_counts["booster"], term_counts["booster"]),
        ("Networks", 1, "relay", term_counts["relay"], term_counts["relay"]),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_insufficient_text_yields_no_suggestions(spark, request, folder):
    assert models.suggest_rule_terms(spark, request.getfixturevalue(folder)).isEmpty()
