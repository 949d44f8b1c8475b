"""SparkSession setup and recommended configuration. User settings always take precedence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_spark_session(app_name: str = "newsloom", web_ui: bool = False) -> SparkSession:
    """Get or create a session with the recommended settings. The Spark UI is off by default."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", web_ui)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    _set_missing_configs(spark, RECOMMENDED_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any of ``settings`` that are not already set, for the duration of a ``with`` block."""
    added_keys = _set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
