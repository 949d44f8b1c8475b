"""Helpers for building small tables and comparing results."""

import re
import unicodedata
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from newsloom.schemas import INPUT_TABLE_SCHEMAS


def at(text):
    return None if text is None else datetime.fromisoformat(text)


def make_arrow_table(name, rows):
    """Build an Arrow input table from dicts or tuples, filling missing columns with nulls."""
    schema = to_arrow_schema(INPUT_TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), INPUT_TABLE_SCHEMAS[name]
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df, *columns):
    """Collect rows as plain tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats within a tolerance."""

    def non_float_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    actual = sorted(actual, key=non_float_key)
    expected = sorted(expected, key=non_float_key)
    assert list(map(non_float_key, actual)) == list(map(non_float_key, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float):
                assert actual_row[name] == pytest.approx(value, rel=1e-9, abs=1e-12), (
                    name,
                    actual_row,
                )


@contextmanager
def settings(spark, values):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def traffic(spark):
    """Yield shuffle write (``shuffled``) and task result (``returned``) byte counts, set on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), returned=stage.resultSize()
            )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def evaluate_expression(spark, column_fn, texts):
    """Apply a column function to each text and return the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def commits(folder):
    """Return the paths of completed commits for all tables under ``folder``."""
    return set(Path(folder).glob("**/_commits/[0-9]*"))


def to_ascii(text):
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))


def extract_terms(summary, stop_words=()):
    terms = re.findall("[a-z0-9_]{2,}", to_ascii(summary or "").lower())
    return [term for term in terms if term not in stop_words]


def build_tfidf_matrix(corpus):
    """Build a dense matrix with one L2-normalized TF-IDF row per tokenized document."""
    term_index = {
        term: n for n, term in enumerate({term for terms in corpus for term in terms})
    }
    counts = np.zeros((len(corpus), len(term_index)))
    for row, terms in zip(counts, corpus):
        for term in terms:
            row[term_index[term]] += 1
    weights = counts * (np.log((1 + len(corpus)) / (1 + (counts > 0).sum(axis=0))) + 1)
    return weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(min=1e-300)
