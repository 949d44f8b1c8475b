"""Test entity recognition with the trained tagger and built-in grammar. All names are fictional."""

import random
import re
from itertools import pairwise

import pytest

from newsloom.functions.text import join_list
from newsloom.learning import tagger
from newsloom.learning.tagger import Tagger, train
from newsloom.operators.folding import normalize_record_summaries
from newsloom.plans import models, text
from newsloom.sources.table import publish, read_published
from newsloom.sources.warehouse import ParquetDataset
from tests import awkward_data
from tests.awkward_data import record
from tests.support import (
    collect_dicts,
    run_sql,
    traffic,
    collect_sorted_tuples,
    write_tables,
)

SENTENCE_TEMPLATES = (
    "PERSON said that ORGANIZATION will launch .",
    "Officials in GPE thanked PERSON .",
    "The rocket of ORGANIZATION landed in GPE .",
    "Debris fell near LOCATION on Monday .",
)


def generate_synthetic_sentences(count):
    """Generate BIO-tagged sentences with random entity names to prevent memorization."""
    rng = random.Random(5)

    def generate_entity_tokens(entity_type):
        random_words = [
            "".join(rng.choices("bdklmnaeiou", k=6)).title() for _ in range(2)
        ]
        words_by_type = {
            "PERSON": random_words,
            "ORGANIZATION": [random_words[0], "Labs"],
            "LOCATION": ["Lake", random_words[0]],
        }
        first, *rest = words_by_type.get(entity_type, random_words[:1])
        return [
            (first, f"B-{entity_type}"),
            *((word, f"I-{entity_type}") for word in rest),
        ]

    def generate_sentence():
        words = rng.choice(SENTENCE_TEMPLATES).split()
        return [
            token
            for w in words
            for token in (generate_entity_tokens(w) if w.isupper() else [(w, "O")])
        ]

    return [(100 + i, generate_sentence()) for i in range(count)]


def extract_entities(tokens, tag_column):
    """Return the (sentence_id, start, length, type) entity spans in sorted BIO-tagged tokens."""
    spans = []
    for token in tokens:
        prefix = token[tag_column][:2]
        entity_type = token[tag_column][2:]
        if prefix == "B-":
            spans.append([token.sentence_id, token.pos, 1, entity_type])
        elif prefix == "I-" and spans:
            sentence_id, start, length, span_type = spans[-1]
            if (sentence_id, start + length, span_type) == (
                token.sentence_id,
                token.pos,
                entity_type,
            ):
                spans[-1][2] += 1
    return set(map(tuple, spans))


def compute_f1_score(tokens):
    gold = extract_entities(tokens, "tag")
    predicted = extract_entities(tokens, "predicted_tag")
    return 2 * len(gold & predicted) / (len(gold) + len(predicted))


def test_held_out_f1_and_quality_report(spark, sample_dir, tmp_path):
    tokens = sorted(
        models.train_entity_tagger(spark, sample_dir, str(tmp_path)).collect()
    )
    assert compute_f1_score(tokens) >= 0.85
    for prev_token, token in pairwise(tokens):
        if token.predicted_tag.startswith("I-"):
            assert (
                token.pos > 1
                and prev_token.predicted_tag[2:] == token.predicted_tag[2:]
            )

    for row in read_published(spark, f"{tmp_path}/tagger_quality").collect():
        gold, predicted = (
            {
                span
                for span in extract_entities(tokens, column)
                if span[3] == row.entity_type
            }
            for column in ("tag", "predicted_tag")
        )
        assert row.precision == pytest.approx(len(gold & predicted) / len(predicted))
        assert row.recall == pytest.approx(len(gold & predicted) / len(gold))


def test_detects_unseen_entities_without_label_leakage(spark, tmp_path):
    def train_and_predict(dataset_name, sentences):
        sentences = sentences + awkward_data.TAGGED_SENTENCES
        data_dir = write_tables(tmp_path / dataset_name, tagged_sentences=sentences)
        return sorted(models.train_entity_tagger(spark, data_dir).collect())

    sentences = generate_synthetic_sentences(200)
    masked_sentences = [
        (n, [(w, tag if n % 5 else None) for w, tag in tokens])
        for n, tokens in sentences
    ]
    baseline_tokens = train_and_predict("seen", sentences)
    masked_tokens = train_and_predict("blind", masked_sentences)
    assert compute_f1_score(baseline_tokens) >= 0.9
    assert [token.predicted_tag for token in baseline_tokens] == [
        token.predicted_tag for token in masked_tokens
    ]
    assert [token.word for token in baseline_tokens if token.sentence_id == 5][2:] == [
        None,
        "Vondel",
        "",
    ]


def test_predicts_outside_tag_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, tagged_sentences=[(5, [("Ada", "B-PERSON")])])
    assert collect_sorted_tuples(models.train_entity_tagger(spark, data_dir)) == [
        (5, 1, "Ada", "B-PERSON", "O")
    ]


def test_predicted_entities_agree_with_gazetteer(spark, sample_dir, tmp_path):
    entities_df = models.extract_entities_learned(spark, sample_dir, str(tmp_path))
    assert entities_df.count() == len(
        run_sql(sample_dir, "SELECT DISTINCT record_no FROM feed_records")
    )
    report = collect_dicts(read_published(spark, f"{tmp_path}/gazetteer_agreement"))
    assert len(report) == 3
    assert all(row["recall"] >= 0.75 and row["listed_share"] >= 0.5 for row in report)


def test_reloaded_model_predicts_same_entities(spark, tmp_path):
    cases = {
        "Zoë  Quill said that Orbix Labs will launch.": (
            "Zoe Quill (PERSON), Orbix Labs (ORGANIZATION)"
        ),
        "It landed in Vondel.\nIt landed in Vondel.": "Vondel (GPE), Vondel (GPE)",
        "Debris fell near Lake Vondel on Monday.": "No entities",
        "宇宙": "No entities",
        None: "No entities",
    }
    records = [
        record(record_no, None, summary) for record_no, summary in enumerate(cases)
    ] * 2
    data_dir = write_tables(
        tmp_path,
        feed_records=records,
        tagged_sentences=generate_synthetic_sentences(200),
    )
    original_df = models.extract_entities_learned(spark, data_dir, f"{tmp_path}/out")
    summaries_df = normalize_record_summaries(
        ParquetDataset(spark, data_dir).read("feed_records")
    )
    entities_df = Tagger.load(spark, f"{tmp_path}/out/tagger_model").with_names(
        summaries_df, ["record_no"]
    )
    reloaded_df = entities_df.select(
        "record_no", join_list(entities_df["names"], "No entities")
    )
    assert (
        collect_sorted_tuples(original_df)
        == collect_sorted_tuples(reloaded_df)
        == list(enumerate(cases.values()))
    )


def test_large_model_retains_and_uses_all_feature_counts(spark, tmp_path):
    """Each of the 240,000 words occurs once, and word identity is the only predictive feature."""
    words_expr = "transform(sequence(id * 4, id * 4 + 3), n -> concat('W', n)) AS words"
    tags_expr = "transform(words, word -> if(hash(word) % 2 = 0, 'B-GPE', 'O')) AS tags"
    sentences_df = (
        spark.range(60_000).selectExpr("id", words_expr).selectExpr("*", tags_expr)
    )
    model_df = publish(train(sentences_df), str(tmp_path))
    assert (
        model_df.filter("slot = 'word' AND startswith(cue, 'word ')").count() == 240_000
    )
    tagged_rows = (
        Tagger(model_df)
        .with_tags(sentences_df.filter("id % 600 = 599"), ["id"])
        .collect()
    )
    assert len(tagged_rows) == 100 and all(
        row.tags == row.predicted_tags for row in tagged_rows
    )


def test_common_word_scores_are_not_shuffled_per_document(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(2)
    sentences = generate_synthetic_sentences(400)
    lines = [" ".join(word for word, _ in tokens) for _, tokens in sentences]
    summaries = [" ".join(rng.sample(lines, 20)) for _ in range(2_000)]
    records = [
        record(record_no, None, summary) for record_no, summary in enumerate(summaries)
    ]
    data_dir = write_tables(tmp_path, feed_records=records, tagged_sentences=sentences)
    with traffic(spark) as metrics:
        assert models.extract_entities_learned(spark, data_dir).count() == 2_000
    assert 0 < metrics["shuffled"] < 3 * sum(map(len, summaries))


def test_tags_are_independent_of_shared_word_limit(spark, monkeypatch):
    rows = [
        (sentence_id, *map(list, zip(*tokens)))
        for sentence_id, tokens in generate_synthetic_sentences(100)
    ]
    rows += [(None, ["Labs", None, "", "X" * 100], [])] * 2 + [
        (1, None, []),
        (2, [], []),
    ]
    sentences_df = spark.createDataFrame(
        rows, "id int, words array<string>, tags array<string>"
    )
    trained_tagger = Tagger(train(sentences_df))
    expected = collect_sorted_tuples(trained_tagger.with_tags(sentences_df, ["id"]))
    assert len(expected) == 103 and all(row[2] == row[3] for row in expected[3:])
    monkeypatch.setattr(tagger, "MAX_SHARED_WORDS", 3)
    assert (
        collect_sorted_tuples(trained_tagger.with_tags(sentences_df, ["id"]))
        == expected
    )


def test_grammar_extracts_entities(spark, tmp_path):
    cases = {
        "On Monday, Director Zoë Quill spoke.": "Zoe Quill (PERSON)",
        "The Bureau of Vondel sued ORBIX.": "Bureau of Vondel (ORGANIZATION), ORBIX (ORGANIZATION)",
        "It rained in Vondel.": "Vondel (GPE)",
        "Vondel voted, and Vondel won.": "Vondel (GPE), Vondel (GPE)",
        "Debris from KV-972 fell into Lake Tarn.": "No entities",
        "": "No entities",
        None: "No entities",
    }
    records = [
        record(record_no, None, summary) for record_no, summary in enumerate(cases)
    ] * 2
    entities_df = text.extract_entities_by_grammar(
        spark, write_tables(tmp_path, feed_records=records)
    )
    assert collect_sorted_tuples(entities_df) == list(enumerate(cases.values()))


def test_grammar_recall_and_precision_against_gazetteer(spark, sample_dir):
    def collect_mentions(query):
        rows = collect_sorted_tuples(query(spark, sample_dir), "record_no", "entities")
        return {
            (record_no, entity)
            for record_no, entities in rows
            for entity in re.findall(r"\w[^,]*\)", entities)
        }

    gold = collect_mentions(text.extract_entities)
    predicted = collect_mentions(text.extract_entities_by_grammar)
    assert len(gold & predicted) >= 0.8 * len(gold)
    assert len(gold & predicted) >= 0.6 * len(predicted)
