import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from newsloom.llm import language_model, markov_chain, queries
from newsloom.llm.arrays import lengths_to_offsets
from newsloom.llm.language_model import LanguageModel, train_and_score
from newsloom.llm.markov_chain import HiddenMarkovModel
from tests.llm.support import EDGE_CASE_ROWS, frame, prose, run_sql, split_words
from tests.support import collect_sorted_tuples

RNG = np.random.default_rng(0)
CHAIN = HiddenMarkovModel(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.uniform(0.1, 3, (3, 4))
)
SEQUENCES = [RNG.integers(4, size=size) for size in (1, 7, 2, 6, 3)]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    [len(sequence) for sequence in SEQUENCES]
)


def enumerate_state_paths(symbols):
    """Yield every hidden state path and its joint weight for the given symbols."""
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(CHAIN.transition[pair] for pair in pairwise(path))
        yield path, CHAIN.start[path[0]] * transition_prob * CHAIN.lift[
            path, symbols
        ].prod()


def compute_expected_unigram_scores(rows, is_train_doc):
    docs = [(doc_id, [*split_words(text, lower=True), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in docs if is_train_doc(doc_id) for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    return counts.total(), [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                )
            ),
        )
        for doc_id, tokens in docs
    ]


@pytest.mark.parametrize("segment", [1, 3, 512])
def test_forward_backward_matches_brute_force(monkeypatch, segment):
    monkeypatch.setattr(markov_chain, "_SEGMENT", segment)
    totals = [
        sum(weight for _, weight in enumerate_state_paths(symbols))
        for symbols in SEQUENCES
    ]
    counts = np.zeros((1 + 3 + 4, 3))
    for symbols, total in zip(SEQUENCES, totals):
        for path, weight in enumerate_state_paths(symbols):
            rows = [0, *(1 + state for state in path[:-1]), *(4 + symbols)]
            np.add.at(counts, (rows, path * 2), weight / total)
    assert CHAIN.log_lifts(*FLATTENED_SEQUENCES) == pytest.approx(np.log(totals))
    assert CHAIN.expected_counts(*FLATTENED_SEQUENCES) == pytest.approx(
        counts, rel=1e-4
    )


def test_long_sequence_does_not_underflow():
    uniform_hmm = HiddenMarkovModel(
        CHAIN.start, CHAIN.transition, np.full((3, 1), 0.01)
    )
    long_sequence = np.zeros(300_000, int), np.array([0, 300_000])
    assert uniform_hmm.log_lifts(*long_sequence) == pytest.approx(
        [300_000 * math.log(0.01)]
    )
    assert uniform_hmm.expected_counts(*long_sequence)[-1].sum() == pytest.approx(
        300_000
    )


def test_single_state_model_matches_unigram_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_LOOKUPS_PER_BUCKET", 2_000)
    rows = [
        (None, "one new"),
        *sorted([*EDGE_CASE_ROWS, (7, prose(50_000)), *[(8, "Two two")] * 2]),
    ]
    model, scores_df = train_and_score(
        frame(spark, rows), col("doc_id") > 0, states=1, iterations=1
    )
    train_tokens, expected = compute_expected_unigram_scores(
        rows, lambda doc_id: (doc_id or 0) > 0
    )
    assert model.vocabulary.tokens == train_tokens
    for column in ("base_score", "score"):
        assert (
            collect_sorted_tuples(scores_df, "doc_id", "n_tokens", "n_known", column)
            == expected
        )


def test_hidden_states_learn_word_cooccurrence(spark, tmp_path):
    rows = [
        (n, prose(80, n, vocabulary=10).replace("w", "ab"[n % 2])) for n in range(40)
    ]
    trained_model, _ = train_and_score(frame(spark, rows), lit(True), states=2)
    trained_model.save(spark, str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    assert model.chain.lift @ model.vocabulary.background == pytest.approx([1, 1])
    eval_rows = [(1, "a1 a2 a3 a4 b1 b2 b3 b4"), (2, "a1 b1 a2 b2 a3 b3 a4 b4")]
    grouped, interleaved = sorted(model.score(frame(spark, eval_rows)).collect())
    assert grouped.base_score == pytest.approx(interleaved.base_score)
    assert grouped.score > interleaved.score + 3


@pytest.mark.parametrize("rows", [[], [(1, "never learned")]])
def test_empty_training_set(spark, rows):
    _, scores_df = train_and_score(frame(spark, rows), lit(False), iterations=1)
    assert collect_sorted_tuples(scores_df) == [
        (1, False, 3, 0, 0, pytest.approx(0))
    ] * len(rows)


def test_query_has_exact_counts_and_beats_baseline_on_held_out_docs(spark, sample_dir):
    def is_train_doc(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 7 != 2

    docs = sorted(
        (row["doc_id"], row["text"]) for row in run_sql(sample_dir, "FROM documents")
    )
    train_tokens, expected = compute_expected_unigram_scores(docs, is_train_doc)
    rows = sorted(queries.language_scores(spark, sample_dir).collect())
    assert [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    ] == expected
    assert all(row.train_tokens == train_tokens for row in rows)
    assert all(row.held_out != is_train_doc(row.doc_id) for row in rows)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(gains) > 0.2
