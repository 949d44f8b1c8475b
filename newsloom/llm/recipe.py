"""Inputs and configuration shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length, when

from newsloom.llm.documents import text_or_empty
from newsloom.llm.mixing import ANY, Mixture

TOKENIZER_FILE = "byte_bpe_50k.json"

# Weights are relative to sibling nodes. Sources are weighted equally so large ones do not dominate.
TARGET_WEIGHTS = {("brief",): 1, ("article",): 6, ("longform",): 3, (ANY, "en"): 3}

# The token budget equals the corpus size; underrepresented leaves are upsampled to their weight.
REPEATING_MIX = Mixture(TARGET_WEIGHTS, share=1.0, max_epochs=3, seed=1)

# Each document appears at most once; overrepresented leaves are downsampled toward their weight.
SINGLE_PASS_MIX = Mixture(TARGET_WEIGHTS, share=0.7, max_epochs=1, seed=1)

_BRIEF_BYTES = 1_500
_ARTICLE_BYTES = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def domain() -> Column:
    """Bucket documents by length. This top level of the mixture sets the long-context share."""
    n_bytes = octet_length(text_or_empty())
    return (
        when(n_bytes < _BRIEF_BYTES, "brief")
        .when(n_bytes < _ARTICLE_BYTES, "article")
        .otherwise("longform")
    )
