"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns unmodified
rows with the input schema, including any extra columns, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm import recipe
from newsloom.llm.decontamination import drop_contaminated
from newsloom.llm.mixing import sample_documents
from newsloom.llm.quality import QualityModel
from newsloom.llm.queries import encode_and_verify
from newsloom.llm.recipe import read_table
from newsloom.llm.simhash import drop_near_duplicates
from newsloom.sources.workspace import materialize

TOKENS_DIR_CONF_KEY = "spark.newsloom.tokens.dir"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Predictions depend only on the full text, so duplicate rows get the same result. Null text is
    treated as empty.
    """
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return QualityModel.fit(corpus, labels).keep_good(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest id per group.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample domains that exceed their target weight, without adding rows or truncating text.

    Null and empty texts are dropped. A null language or source is treated as a separate category,
    and duplicate rows are kept or dropped together.
    """
    return sample_documents(docs, recipe.SINGLE_PASS_MIX, recipe.domain())


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files, then read them back and return a summary of each row.

    Files are written to the directory set by the Spark config key ``TOKENS_DIR_CONF_KEY``, or to a
    new directory in shared storage if it is unset. Null or empty text is encoded as just the
    end-of-document token.
    """
    return encode_and_verify(docs, spark.conf.get(TOKENS_DIR_CONF_KEY, None))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
