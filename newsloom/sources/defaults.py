"""Default topics, rules and stop words, so a new warehouse works without configuration."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from newsloom.schemas import DEFAULT_TOPIC, INPUT_TABLE_SCHEMAS
from newsloom.sources.files import Location
from newsloom.sources.table import empty_table
from newsloom.sources.warehouse import ParquetDataset, Tables

# Space news topics and their matching terms, in order of precedence.
TOPIC_TERMS = {
    "Space Launches and Missions": (
        "launch",
        "falcon",
        "rocket",
        "mission",
        "spaceship",
    ),
    "Satellites and Telecommunications": (
        "satellite",
        "starlink",
        "telecom",
        "gps",
        "navigation",
    ),
    "Aerospace Development and Technology": (
        "propulsion",
        "fuel",
        "materials",
        "ai",
        "robotics",
    ),
    "Astronomy and Space Science": ("black hole", "exoplanet", "big bang", "cosmology"),
    "Space Industry and Economy": ("contract", "funding", "investment", "merger"),
    "Space Phenomena and Controversies": ("ufo", "uap", "alien", "extraterrestrial"),
    "Space Policies and Regulations": ("law", "treaty", "security", "debris"),
}


class Defaults(Tables):
    """The built-in tables. A ``<name>.parquet`` in the ``overrides`` folder takes precedence."""

    def __init__(self, spark: SparkSession, overrides: str | None = None):
        if overrides and not Location(spark, overrides).exists():
            raise FileNotFoundError(f"there is no settings folder {overrides}")
        self.spark = spark
        self.overrides = overrides

    def read(self, name: str) -> DataFrame:
        if self.overrides and Location(self.spark, self.overrides).holds(
            f"{name}.parquet"
        ):
            return ParquetDataset(self.spark, self.overrides).read(name)
        rows = _get_default_rows(name)
        schema = INPUT_TABLE_SCHEMAS[name]
        return (
            self.spark.createDataFrame(rows, schema)
            if rows
            else empty_table(self.spark, schema)
        )


def _get_default_rows(table_name: str) -> list[tuple]:
    if table_name == "dim_topic":
        return list(enumerate([*TOPIC_TERMS, DEFAULT_TOPIC], start=1))
    if table_name == "topic_rules":
        rules = [
            (term, topic) for topic, terms in TOPIC_TERMS.items() for term in terms
        ]
        return [(rule_no, *rule) for rule_no, rule in enumerate(rules, start=1)]
    if table_name == "stop_words":
        return [
            (word,) for word in set(StopWordsRemover.loadDefaultStopWords("english"))
        ]
    return []
