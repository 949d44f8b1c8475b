import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.llm import queries
from newsloom.llm.quality import Network, QualityModel
from newsloom.llm.word_vectors import DIMENSIONS, WordVectors
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    frame,
    prose,
    run_sql,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])


def shouted(words, seed):
    """Generate synthetic low-quality text in uppercase with exclamation marks."""
    return prose(words, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    docs = [(n, (prose if n % 2 else shouted)(60, n)) for n in range(100, 180)]
    labels = [(n, n % 2) for n, _ in docs] + [(101, 1), (1, None), (None, 0), (999, 0)]
    corpus_df = frame(spark, [*docs, *docs[:5], *EDGE_CASE_ROWS, (None, "x")])
    model_dir = f"{tmp_path_factory.mktemp('quality')}/model"
    QualityModel.fit(
        corpus_df, frame(spark, labels, LABELS_SCHEMA), max_examples=60
    ).save(spark, model_dir)
    return QualityModel.load(spark, model_dir)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    rows = [
        (0, "red cat sat " * 9 + "red dog sat " * 9),
        (1, "big sun rose " * 9),
        (2, None),
    ]
    vectors = WordVectors.learn(frame(spark, rows))
    cat, dog, sun = vectors.pool(pa.array([b"cat", b"dog", b"sun"]))[:, :DIMENSIONS]
    assert np.linalg.norm(cat - dog) < 0.75 * np.linalg.norm(cat - sun)
    assert np.array_equal(
        vectors.table, WordVectors.learn(frame(spark, rows, partitions=1)).table
    )


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (6_000, 2))
    true_probs = np.where(features.prod(axis=1) > 0, 0.85, 0.15)
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    network = Network.fit(features, labels)
    assert network.probabilities(features) == pytest.approx(true_probs, abs=0.05)
    recalibrated = Network(network.hidden, 4 * network.output).calibrated(
        features, labels
    )
    assert recalibrated.temperature == pytest.approx(4, rel=0.15)


def test_scores_every_edge_case_row_on_full_text(spark, model):
    junk_suffix_text = prose(2_000) + " " + shouted(400_000, 1)
    rows = [
        *EDGE_CASE_ROWS,
        (7, junk_suffix_text),
        (8, prose(80)),
        (8, prose(80)),
        (None, prose(80)),
    ]
    actual = collect_sorted_tuples(model.score(frame(spark, rows)))
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[2], scores[3]] == pytest.approx([scores[1]] * 2)
    assert (
        scores[7] < 0.3 and scores[None] == pytest.approx(scores[8]) and scores[8] > 0.7
    )


def test_filter_preserves_high_quality_rows(spark, model):
    docs_df = frame(
        spark, [(1, prose(50)), (1, prose(50)), (2, shouted(50, 2)), (None, prose(70))]
    )
    assert_rows_preserved(model.keep_good(docs_df), docs_df, [1, 1, None])
    assert model.score(frame(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "docs, labels, score", [([], [], 1), (EDGE_CASE_ROWS, [(4, 0)], 0)]
)
def test_score_is_zero_or_one_when_training_data_lacks_a_class(
    spark, docs, labels, score
):
    fitted_model = QualityModel.fit(
        frame(spark, docs), frame(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_tuples(fitted_model.score(frame(spark, [(1, None)]))) == [
        (1, score)
    ]


def test_query_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in run_sql(sample_dir, "FROM labels")
    }
    rows = sorted(queries.quality_scores(spark, sample_dir).collect())
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([held_out[n] == labels[n] for n in held_out.keys() & labels.keys()])
        >= 0.97
    )

    flipped = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table([list(labels), flipped], schema=LABELS_SCHEMA),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rerun_rows = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows]
    )
