"""A named entity recogniser trained on tagged sentences, which also finds names in no gazetteer.

Training is a single distributed count over all tokens, and the resulting counts are the model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    try_divide,
    when,
)

from newsloom.functions.text import entity_label, tokens
from newsloom.learning.decoder import (
    BOUNDARY_TOKEN,
    OUTSIDE_TAG,
    TAG_SLOT,
    WORD_SLOT_WEIGHTS,
    Decoder,
    WordScores,
    extract_word_features,
)
from newsloom.operators.joins import lookup
from newsloom.schemas import ENTITY_TYPES, LONG, TEXT, struct_of
from newsloom.sources.table import Table
from newsloom.sources.workspace import materialize

MODEL = struct_of(slot=TEXT, cue=TEXT, tag=TEXT, uses=LONG)

# Scores for this many of the most frequent words are broadcast instead of joined to each text.
MAX_SHARED_WORDS = 50_000
_MAX_SHARED_LENGTH = 64

# Any text may need these two tokens: padding for a missing neighbour and the null word placeholder.
_IMPLIED = (BOUNDARY_TOKEN, "")

_VIEWS = ("shape", "end", "word")

# Matches a position-prefixed 'B-' tag and any following 'I-' tags of the same entity type.
_SPAN = r"\d+:B-(\S++)(?: \d+:I-\1(?!\S))*+"


def collect_words_and_tags(sentences: DataFrame) -> DataFrame:
    """Return sentence_id with parallel ``words`` and ``tags`` arrays. Null tags default to 'O'."""
    tags = transform("tokens.tag", lambda tag: coalesce(tag, lit(OUTSIDE_TAG)))
    return sentences.select(
        "sentence_id", col("tokens.word").alias("words"), tags.alias("tags")
    )


def train(sentences: DataFrame) -> DataFrame:
    """Train on ``collect_words_and_tags`` output by counting each slot, feature (``cue``) and tag."""
    position = col("place")
    slot_columns = {
        "before": coalesce(get("words", position - 1), lit(BOUNDARY_TOKEN)),
        "word": coalesce(get("words", position), lit("")),
        "after": coalesce(get("words", position + 1), lit(BOUNDARY_TOKEN)),
        TAG_SLOT: coalesce(get("tags", position - 1), lit(OUTSIDE_TAG)),
    }
    counts = (
        sentences.select("words", "tags", posexplode("tags").alias("place", "tag"))
        .withColumns(slot_columns)
        .unpivot("tag", list(slot_columns), "slot", "value")
        .groupBy("slot", "value", "tag")
        .count()
    )
    word_features = array("views.shape", "views.end", "views.word")
    is_word_slot = col("slot").isin(*WORD_SLOT_WEIGHTS)
    features = when(is_word_slot, word_features).otherwise(array("value"))
    return (
        counts.withColumn("views", _word_feature_struct("value"))
        .withColumn("cue", explode_outer(features))
        .groupBy("slot", "cue", "tag")
        .agg(F.sum("count").alias("uses"))
    )


class Tagger:
    """Applies a trained tagging model of any size.

    The model's counts stay in a table that is joined to the distinct input words. Only the tag
    transitions and the scores of the most frequent words are sent to every task. Scores for the
    remaining words are joined to each text.
    """

    def __init__(self, model: DataFrame):
        is_transition = col("slot") == TAG_SLOT
        self._decoder = Decoder(
            model.filter(is_transition).select("cue", "tag", "uses").collect()
        )
        counts = collect_list(struct("slot", "tag", "uses")).alias("counts")
        self._by_cue = model.filter(~is_transition).groupBy("cue").agg(counts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Tagger:
        """Load a tagger from the model published in ``folder``."""
        table = Table(spark, folder, MODEL)
        if not table.exists():
            raise FileNotFoundError(f"there is no tagger model in {folder}")
        return cls(table.read())

    def with_tags(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``predicted_tags`` for the ``words`` array. Only duplicate rows may share a key."""
        words = col("words")
        return self._decoded(
            df, key, words, Decoder.tag, "predicted_tags", "array<string>"
        )

    def with_names(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``names``: 'Name (TYPE)' for each person, organisation and place, in text order.

        Can be used as a load's ``find_names`` callback.
        """
        words = tokens(replace("summary", lit("\n"), lit(f" {BOUNDARY_TOKEN} ")))
        result_type = "array<struct<name:string, entity_type:string>>"
        df = self._decoded(df, key, words, Decoder.names, "names", result_type)
        valid_entities = F.filter("names", _is_valid_entity_name)
        labels = transform(
            valid_entities, lambda x: entity_label(x["name"], x["entity_type"])
        )
        return df.withColumn("names", labels)

    def _decoded(
        self,
        df: DataFrame,
        key: Sequence[str],
        words: Column,
        decode_fn: Callable,
        into: str,
        result_type: str,
    ) -> DataFrame:
        decoder, spark = self._decoder, df.sparkSession
        df = materialize(df.dropDuplicates(list(key)), "texts")
        text_words = df.select(*key, explode(array_distinct(words)).alias("_word"))
        text_words = text_words.dropna(subset="_word")
        special_tokens = spark.range(1).select(explode(lit(list(_IMPLIED))))
        doc_freqs = (
            text_words.select("_word").union(special_tokens).groupBy("_word").count()
        )
        scores = materialize(
            self._scores(doc_freqs).toDF("_word", "texts", "_scores"), "scores"
        )

        common_scores = materialize(_most_frequent_words(scores), "common-words")
        broadcast_scores = spark.sparkContext.broadcast(common_scores.toArrow())
        rare_scores = (
            text_words.join(broadcast(common_scores), "_word", "left_anti")
            .transform(lookup, scores.drop("texts"), "_word")
            .groupBy(*key)
            .agg(collect_list(struct(*common_scores.columns)).alias("_rare"))
        )

        def decode(texts: pa.Array, batch_rare_scores: pa.Array) -> pa.Array:
            columns = zip(
                broadcast_scores.value.columns, batch_rare_scores.flatten().flatten()
            )
            word_scores = WordScores(
                *(pa.concat_arrays([*common.chunks, rare]) for common, rare in columns)
            )
            return decode_fn(decoder, texts, word_scores)

        decoded = arrow_udf(decode, result_type)(words, "_rare")
        return lookup(df, rare_scores, key).withColumn(into, decoded).drop("_rare")

    def _scores(self, words: DataFrame) -> DataFrame:
        """Add tag scores, computed from feature counts, to (word, document frequency) rows."""
        decoder = self._decoder

        def score_features(
            shape: pa.Array, suffix: pa.Array, word: pa.Array
        ) -> pa.Array:
            return decoder.weigh([shape, suffix, word])

        words = words.toDF("text", "texts").select("*", _word_feature_struct("text"))
        words = words.select("text", "texts", "views.*")
        # The coarsest feature has the largest count arrays, so join it last to avoid shuffling them.
        for feature in reversed(_VIEWS):
            words = lookup(words.withColumnRenamed(feature, "cue"), self._by_cue, "cue")
            words = words.drop("cue").withColumnRenamed("counts", feature)
        return words.select(
            "text",
            "texts",
            arrow_udf(score_features, "binary")(*_VIEWS).alias("scores"),
        )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per entity type from ``tags`` and ``predicted_tags``.

    A predicted entity is correct if its position, length and type all match.
    """
    num_gold, num_predicted, num_correct = (
        count_if(col("role") == r) for r in ("given", "found", "right")
    )
    return (
        predictions.select(
            _extract_entity_spans("tags").alias("given"),
            _extract_entity_spans("predicted_tags").alias("found"),
        )
        .withColumn("right", array_intersect("given", "found"))
        .unpivot([], None, "role", "spans")
        .select("role", explode("spans").alias("span"))
        .groupBy(regexp_extract("span", _SPAN, 1).alias("entity_type"))
        .agg(
            num_gold.alias("names"),
            num_predicted.alias("predicted"),
            try_divide(num_correct, num_predicted).alias("precision"),
            try_divide(num_correct, num_gold).alias("recall"),
        )
    )


def _most_frequent_words(scores: DataFrame) -> DataFrame:
    """Select the word scores to broadcast. The result is bounded regardless of corpus size."""
    short_words = scores.filter(length("_word") <= _MAX_SHARED_LENGTH)
    ordered = short_words.orderBy(
        col("_word").isin(*_IMPLIED).desc(), desc("texts"), "_word"
    )
    return ordered.limit(len(_IMPLIED) + MAX_SHARED_WORDS).drop("texts")


def _word_feature_struct(column: str) -> Column:
    def extract_features(words: pa.Array) -> pa.Array:
        return pc.make_struct(*extract_word_features(words), field_names=_VIEWS)

    return arrow_udf(extract_features, "shape string, end string, word string")(
        column
    ).alias("views")


def _is_valid_entity_name(found: Column) -> Column:
    """Check that the type is supported and the name starts and ends with a word character.

    Commas are rejected because they would split the name in a comma-separated list.
    """
    return found["entity_type"].isin(*ENTITY_TYPES) & found["name"].rlike(
        r"\A\w(?:[^,]*\w)?\z"
    )


def _extract_entity_spans(tags: str) -> Column:
    """Extract each entity span as a string of position-prefixed tags, such as '3:B-GPE 4:I-GPE'."""
    indexed_tags = transform(tags, lambda tag, position: concat_ws(":", position, tag))
    return regexp_extract_all(array_join(indexed_tags, " "), lit(_SPAN), 0)
