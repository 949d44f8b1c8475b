"""Rule-based named entity recognition for English that needs no gazetteer or training.

A chunk is a sequence of capitalised words plus an optional adjacent context word. Each distinct
chunk is classified once and votes for its name's entity type. Votes are aggregated over the whole
corpus, so 'in Vondel' in some summaries labels 'Vondel' as a place in all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    upper,
    when,
)

from newsloom.functions.text import entity_label
from newsloom.operators.entities import filter_supported_entity_types
from newsloom.operators.joins import lookup, lookup_elements
from newsloom.sources.workspace import materialize

# English word lists used to detect entity boundaries and types.
SENTENCE_STARTERS = """A About According After An And As At Before Both But By During Each Every For From He
    Her His How If In It Its Neither Of On Once Our Over She Since Some That The Their These They
    This Those To Under Until We What When Where While Who Why With"""
CALENDAR_WORDS = """Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April
    May June July August September October November December"""
TITLES = """Administrator Astronaut CEO Chair Chief Commander Cosmonaut Director Dr Engineer
    Governor Minister Mr Mrs Ms President Professor Secretary Senator"""
ORGANISATION_WORDS = """Academy Administration Aerospace Agency Alliance Association Authority Bank
    Board Bureau College Commission Committee Company Corp Corporation Council Department Dynamics
    Force Foundation Group Inc Industries Institute Laboratory Labs Ltd Ministry Network News Office
    Orbital Society Systems Technologies Union University Works"""
LANDMARK_WORDS = """Base Basin Bay Center Complex Crater Desert Lake Mount Observatory Ocean Range
    River Sea Spaceport Station Telescope Valley"""
PLACE_WORDS = """Cape City County East Fort Islands Kingdom Los New North Port Province Republic
    Saint San Santa South States West"""
PLACE_PREPOSITIONS = "across in near throughout"
SPEECH_VERBS = "added explained said says told wrote"

# Vote weights, strongest first: a keyword in the name, a context word, the name's shape.
_BY_OWN_WORD, _BY_NEIGHBOUR, _BY_FORM = 100, 10, 1


def with_recognised_names(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``names``: 'Name (TYPE)' for people, organisations and places in ASCII-folded summaries."""
    chunk_matches = regexp_extract_all("summary", lit(_build_chunk_pattern()), 0)
    rows = materialize(rows.withColumn("_chunks", chunk_matches), "chunked")
    chunk_counts = (
        rows.select(explode("_chunks").alias("chunk")).groupBy("chunk").count()
    )
    classified = materialize(_classify_chunks(chunk_counts), "chunks")
    entity_types = (
        classified.groupBy("name", "vote.entity_type")
        .agg(F.sum(col("count") * col("vote.weight")).alias("support"))
        .filter(col("support") > 0)
        .groupBy("name")
        .agg(
            max_by("entity_type", struct("support", "entity_type")).alias("entity_type")
        )
    )
    labels = lookup(
        classified, filter_supported_entity_types(entity_types), "name", "inner"
    ).select("chunk", entity_label(col("name"), col("entity_type")).alias("label"))
    labels = materialize(labels, "labels")
    return lookup_elements(rows, key, col("_chunks"), labels, into="names").drop(
        "_chunks"
    )


def _build_word_pattern(*word_lists: str) -> str:
    return rf"\b(?:{'|'.join(' '.join(word_lists).split())})\b"


def _build_chunk_pattern() -> str:
    """Build the chunk regex. Mid-sentence matches include the preceding space or parenthesis."""
    word = r"[A-Z][A-Za-z]++(?:-[A-Z][a-z]++)*+(?![\w]|-\d)"
    separator = rf"(?: |(?= (?:of|for) )(?<={_build_word_pattern(ORGANISATION_WORDS)}) (?:of|for) )"
    left_context = rf"{_build_word_pattern(PLACE_PREPOSITIONS)} |(?<=[\w,;]) |\("
    return rf"(?:{left_context}|\b){word}(?:{separator}{word})*+(?: {_build_word_pattern(SPEECH_VERBS)})?"


def _classify_chunks(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``name`` and ``vote``, which is null for an ambiguous sentence-initial word."""
    chunk, name = col("chunk"), col("name")
    prefix_pattern = rf"^[^A-Z]*+(?:{_build_word_pattern(SENTENCE_STARTERS, CALENDAR_WORDS, TITLES)} ?)*+"
    suffix_pattern = rf" ?{_build_word_pattern(SPEECH_VERBS)}$"
    word_count = size(split(name, " "))
    could_be_person = word_count.between(2, 3)

    def build_vote(entity_type: str, weight: int) -> Column:
        return struct(
            lit(entity_type).alias("entity_type"), lit(weight).alias("weight")
        )

    vote = (
        when(
            name.rlike(_build_word_pattern(ORGANISATION_WORDS)),
            build_vote("ORGANIZATION", _BY_OWN_WORD),
        )
        .when(
            name.rlike(_build_word_pattern(LANDMARK_WORDS)),
            build_vote("LOCATION", _BY_OWN_WORD),
        )
        .when(
            name.rlike(_build_word_pattern(PLACE_WORDS)),
            build_vote("GPE", _BY_OWN_WORD),
        )
        .when(name == upper(name), build_vote("ORGANIZATION", _BY_NEIGHBOUR))
        .when(
            chunk.rlike(_build_word_pattern(TITLES)),
            build_vote("PERSON", _BY_NEIGHBOUR),
        )
        .when(
            chunk.rlike(_build_word_pattern(PLACE_PREPOSITIONS, "In")),
            build_vote("GPE", _BY_NEIGHBOUR),
        )
        .when(
            chunk.rlike(_build_word_pattern(SPEECH_VERBS)) & could_be_person,
            build_vote("PERSON", _BY_NEIGHBOUR),
        )
        .when(could_be_person, build_vote("PERSON", _BY_FORM))
        .otherwise(build_vote("ORGANIZATION", _BY_FORM))
    )
    is_sentence_initial_word = (chunk == name) & name.rlike("^[A-Z][a-z]+$")
    return (
        chunks.withColumn(
            "name", regexp_replace(chunk, f"{prefix_pattern}|{suffix_pattern}", "")
        )
        .filter(name != "")
        .withColumn("vote", when(~is_sentence_initial_word, vote))
    )
