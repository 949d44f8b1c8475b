"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2

from newsloom.llm import recipe
from newsloom.llm.exact_dedup import exact_duplicate_groups
from newsloom.llm.html_extraction import extract_main_text
from newsloom.llm.language_model import train_and_score
from newsloom.llm.mixing import LEVELS, mix_sources
from newsloom.llm.quality import THRESHOLD, QualityModel
from newsloom.llm.recipe import read_table
from newsloom.llm.simhash import near_duplicate_groups
from newsloom.llm.substring_dedup import remove_repeated_passages
from newsloom.llm.token_files import read_token_files, write_token_files
from newsloom.llm.warc import archive_pages, describe_archive
from newsloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, and read back their metadata."""
    folder = resolve_output_folder(spark, out_dir, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return describe_archive(spark, folder)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_holdout(one_in=4)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one in seven from training."""
    model, scores = train_and_score(
        read_table(spark, data_dir, "documents"), ~_is_holdout(one_in=7)
    )
    return scores.select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), keep_spacing=False
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mixture using the target weights."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "domain", recipe.domain()
    )
    samples = mix_sources(docs, recipe.REPEATING_MIX)
    return samples.select("doc_id", *LEVELS, "epoch", "n_tokens", "tokens_taken")


def token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and read back per-document metadata."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), out_dir)


def encode_and_verify(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write token files, then decode them to return each document's offset, length and checksum."""
    folder = resolve_output_folder(docs.sparkSession, out_dir, "tokens")
    write_token_files(docs, folder, recipe.tokenizer_path())
    log.info("wrote token files to %s", folder)
    decoded = read_token_files(docs.sparkSession, folder)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_holdout(one_in: int) -> Column:
    return crc32(col("doc_id").cast("string")) % one_in == 2
