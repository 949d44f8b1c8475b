"""A hidden Markov language model over a corpus's full vocabulary, trained with Baum-Welch.

The vocabulary is a table of training word counts and is never collected to the driver. The base
model is a unigram model with add-one smoothing. Each hidden state scales its probabilities per
symbol: the most frequent words have dedicated symbols, and the rest are hashed by suffix into
shared ones. This keeps the parameters sent to tasks at a fixed size while still giving every word
its own probability.

Texts are dictionary-encoded in chunks. Only the dictionaries are joined with the vocabulary, so a
word costs one lookup per chunk regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    substring,
    xxhash64,
)
from xxhash import xxh64_intdigest

from newsloom.llm.arrays import (
    Batches,
    limit_arrow_batch_bytes,
    group_by_bucket,
    chunks,
    pack_into_buckets,
    load_arrays,
    lengths_to_offsets,
    packed,
    save_arrays,
    sum_over_partitions,
    unpack_arrays,
)
from newsloom.llm.documents import doc_id, text_or_empty
from newsloom.llm.markov_chain import HiddenMarkovModel
from newsloom.sources.workspace import materialize, get_partition_count, staged

STATES = 8
ITERATIONS = 4

_OWN_SYMBOLS = 2_047
_SHARED_SYMBOLS = 4_096
_SYMBOLS = 1 + _OWN_SYMBOLS + _SHARED_SYMBOLS
_UNKNOWN = 0

# The end-of-text token is the empty string, which cannot collide with a real word.
_END = b""
_SPARK_HASH_SEED = 42
_DICTIONARY_BYTES = 12 * 2**20
_RECURSION_BYTES = 2 * 2**20
_LOOKUPS_PER_BUCKET = 500_000
_CHUNKS = (
    "doc_ids array<long>, learned array<boolean>, lengths array<long>, codes binary, "
    "words array<binary>, uses array<long>"
)
_SEQUENCES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, symbols binary"


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of (word, count, symbol), with distinct word and token counts per symbol."""

    table: DataFrame
    words: np.ndarray
    uses: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.uses.sum())

    @property
    def prior(self) -> np.ndarray:
        """Pseudocounts per symbol: one for each word and one for the unknown token."""
        return self.words + (np.arange(_SYMBOLS) == _UNKNOWN)

    @property
    def smoothed_tokens(self) -> int:
        return self.tokens + int(self.prior.sum())

    @property
    def background(self) -> np.ndarray:
        return (self.uses + self.prior) / self.smoothed_tokens


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Unless saved, its vocabulary is lost when the Spark application ends."""

    vocabulary: Vocabulary
    chain: HiddenMarkovModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        params = load_arrays(spark, f"{folder}/parameters")
        table = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            Vocabulary(table, params.pop("words"), params.pop("uses")),
            HiddenMarkovModel(**params),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.vocabulary.table.write.parquet(f"{folder}/vocabulary")
        totals = {"words": self.vocabulary.words, "uses": self.vocabulary.uses}
        save_arrays(spark, f"{folder}/parameters", **totals, **vars(self.chain))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, with the same output schema as ``train_and_score``."""
        with _stage_chunks(docs, lit(False)) as encoded_chunks:
            return _score_sequences(
                _build_sequences(encoded_chunks, self.vocabulary), self.chain
            )


def train_and_score(
    docs: DataFrame,
    learn_from: Column,
    states: int = STATES,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``learn_from`` is true, and score all rows.

    Tokens are the ASCII-lowercased words plus an end-of-text token. The scores contain ``doc_id``,
    ``learned``, ``n_tokens``, ``n_known``, and the text's exact log10 probability under the base
    model (``base_score``) and the HMM (``score``). All out-of-vocabulary words map to a single
    unknown token.

    Null or empty text has only the end-of-text token, and long texts are not truncated. Duplicate
    rows are each trained on and scored, ids do not affect the result, and a null ``learn_from`` is
    treated as false. With no training rows, every token is unknown and every score is 0. Empty
    input returns no rows. Other columns are ignored.
    """
    with _stage_chunks(docs, learn_from) as encoded_chunks:
        vocabulary = _build_vocabulary(encoded_chunks)
        sequences = _build_sequences(encoded_chunks, vocabulary)
    train_sequences = sequences.filter("learned").select("symbols")
    chain = HiddenMarkovModel.random(states, vocabulary.background, seed)
    shape = (1 + states + _SYMBOLS, states)
    for _ in range(iterations):
        counts = sum_over_partitions(
            train_sequences,
            partial(_compute_expected_counts, chain=chain, shape=shape),
            shape,
        )
        chain = HiddenMarkovModel.from_counts(
            counts, vocabulary.background, vocabulary.prior
        )
    return LanguageModel(vocabulary, chain), _score_sequences(sequences, chain)


@contextmanager
def _stage_chunks(docs: DataFrame, learn_from: Column) -> Iterator[DataFrame]:
    is_training = coalesce(learn_from, lit(False)).alias("learned")
    texts = docs.select(
        doc_id(), is_training, text_or_empty().cast("binary").alias("text")
    )
    encoded_chunks = texts.mapInArrow(_encode_chunks, _CHUNKS)
    encoded_chunks = encoded_chunks.withColumn("chunk", monotonically_increasing_id())
    with limit_arrow_batch_bytes(docs.sparkSession, _DICTIONARY_BYTES), staged(
        encoded_chunks, "chunks"
    ) as staged_chunks:
        yield staged_chunks


def _encode_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk with its distinct words, their training counts and token codes."""
    for chunk in chunks(batches, "text", _DICTIONARY_BYTES):
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(chunk["text"].view(pa.string()))
        )
        tokens = pa.concat_arrays(
            [pa.array([_END]), word_lists.values.view(pa.binary())]
        )
        tokens = tokens.dictionary_encode()

        # Code 0 is the end-of-text token, but also any empty word from leading/trailing whitespace.
        codes = tokens.indices.to_numpy()[1:]
        offsets = lengths_to_offsets(codes > 0)[word_lists.offsets.to_numpy()]
        codes = np.insert(codes[codes > 0], offsets[1:], 0)
        lengths = np.diff(offsets) + 1
        is_training = np.repeat(
            chunk["learned"].to_numpy(zero_copy_only=False), lengths
        )
        word_counts = np.bincount(codes[is_training], minlength=len(tokens.dictionary))
        yield pa.record_batch(
            {
                "doc_ids": _to_single_row_list(chunk["doc_id"]),
                "learned": _to_single_row_list(chunk["learned"]),
                "lengths": [lengths],
                "codes": [
                    zstandard.compress(
                        codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    )
                ],
                "words": _to_single_row_list(tokens.dictionary),
                "uses": [word_counts],
            }
        )


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_vocabulary(encoded_chunks: DataFrame) -> Vocabulary:
    counts = (
        encoded_chunks.select(inline(arrays_zip("words", "uses")).alias("word", "uses"))
        .groupBy("word")
        .agg(F.sum("uses").alias("count"))
        .filter(col("count") > 0)
    )
    counts = materialize(counts, "vocabulary").withColumn("hash", xxhash64("word"))
    top_words = counts.orderBy(desc("count"), "hash").limit(_OWN_SYMBOLS)
    dedicated_symbols = top_words.agg(sort_array(collect_set("hash")).alias("hashes"))
    dedicated_symbols = materialize(
        dedicated_symbols.select(posexplode("hashes").alias("own", "hash")),
        "common-words",
    )
    suffix_symbol = _OWN_SYMBOLS + pmod(
        xxhash64(substring("word", -3, 3)), lit(_SHARED_SYMBOLS)
    )
    table = counts.join(broadcast(dedicated_symbols), "hash", "left").select(
        "word", "count", (1 + coalesce("own", suffix_symbol)).alias("symbol")
    )
    totals = np.zeros((2, _SYMBOLS), np.int64)
    for symbol, *sums in (
        table.groupBy("symbol").agg(count("*"), F.sum("count")).collect()
    ):
        totals[:, symbol] = sums
    return Vocabulary(table, *totals)


def _build_sequences(encoded_chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's base score and symbols, using a 64-bit word hash as the join key."""
    num_lookups = encoded_chunks.agg(F.sum(size("uses"))).first()[0] or 0
    buckets = int(num_lookups + vocabulary.words.sum()) // _LOOKUPS_PER_BUCKET + 1
    lookup_requests = encoded_chunks.select("chunk", "words").mapInArrow(
        partial(_emit_lookup_requests, buckets=buckets),
        "bucket int, hashes binary, codes binary, chunk long",
    )
    entries = vocabulary.table.select(xxhash64("word").alias("hash"), "count", "symbol")
    entries = entries.withColumn("bucket", pmod("hash", lit(buckets)).cast("int"))
    lookup_results = (
        group_by_bucket(lookup_requests, buckets)
        .cogroup(group_by_bucket(entries, buckets))
        .applyInArrow(
            _lookup_symbols, "chunk long, codes binary, counts binary, symbols binary"
        )
    )
    sequences = (
        encoded_chunks.drop("words", "uses")
        .groupBy("chunk")
        .cogroup(lookup_results.groupBy("chunk"))
        .applyInArrow(_make_chunk_translator(vocabulary.smoothed_tokens), _SEQUENCES)
    )
    sequences = materialize(sequences, "sequences")
    parallelism = encoded_chunks.sparkSession.sparkContext.defaultParallelism
    if get_partition_count(sequences) < parallelism:
        return materialize(sequences.repartition(parallelism), "sequences")
    return sequences


def _emit_lookup_requests(batches: Batches, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_id, words in zip(batch["chunk"], batch["words"]):
            words = words.values.to_numpy(zero_copy_only=False)
            hashes = (xxh64_intdigest(word, _SPARK_HASH_SEED) for word in words)
            hashes = np.fromiter(hashes, np.uint64).view(np.int64)
            codes = np.arange(len(words), dtype=np.int32)
            rows = pack_into_buckets(hashes, buckets, hashes=hashes, codes=codes)
            yield pa.record_batch(
                {**rows, "chunk": pa.repeat(chunk_id, len(rows["bucket"]))}
            )


def _lookup_symbols(questions: pa.Table, entries: pa.Table) -> pa.Table:
    hashes, offsets = unpack_arrays(questions["hashes"], np.int64)
    matches = entries.take(pc.index_in(hashes, entries["hash"].combine_chunks()))
    counts = matches["count"].fill_null(0).to_numpy()
    symbols = matches["symbol"].fill_null(_UNKNOWN).to_numpy().astype(np.uint16)
    lookup_results = questions.select(["chunk", "codes"]).append_column(
        "counts", packed(counts, offsets)
    )
    return lookup_results.append_column("symbols", packed(symbols, offsets))


def _make_chunk_translator(smoothed_tokens: int):
    def translate_chunk(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        code_order = np.argsort(unpack_arrays(lookup_results["codes"], np.int32)[0])
        counts = unpack_arrays(lookup_results["counts"], np.int64)[0][code_order]
        symbols = unpack_arrays(lookup_results["symbols"], np.uint16)[0][code_order]
        byte_planes = np.frombuffer(
            zstandard.decompress(chunk["codes"][0].as_py()), np.uint8
        )
        codes = byte_planes.reshape(4, -1).T.copy().view(np.int32).ravel()
        lengths = chunk["lengths"][0].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        log_probs = np.log10((counts + 1) / smoothed_tokens)
        return pa.table(
            {
                "doc_id": chunk["doc_ids"][0].values,
                "learned": chunk["learned"][0].values,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[codes], offsets[:-1], dtype=np.int64
                ),
                "base_score": np.add.reduceat(log_probs[codes], offsets[:-1]),
                "symbols": packed(symbols[codes], offsets),
            }
        )

    return translate_chunk


def _compute_expected_counts(
    batches: Batches, chain: HiddenMarkovModel, shape: tuple[int, int]
) -> np.ndarray:
    counts = np.zeros(shape)
    for chunk in chunks(batches, "symbols", _RECURSION_BYTES):
        counts += chain.expected_counts(*unpack_arrays(chunk["symbols"], np.uint16))
    return counts


def _score_sequences(sequences: DataFrame, chain: HiddenMarkovModel) -> DataFrame:
    @arrow_udf("double")
    def log_lift(symbols: pa.Array) -> pa.Array:
        symbol_chunks = chunks(
            [pa.record_batch({"symbols": symbols})], "symbols", _RECURSION_BYTES
        )
        log_lifts = [
            chain.log_lifts(*unpack_arrays(chunk["symbols"], np.uint16))
            for chunk in symbol_chunks
        ]
        return pa.array(np.concatenate(log_lifts) / np.log(10))

    return sequences.withColumn("score", col("base_score") + log_lift("symbols")).drop(
        "symbols"
    )
