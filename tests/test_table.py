from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from newsloom.concurrency import together
from newsloom.schemas import LONG, TEXT, struct_of
from newsloom.sources import table as table_module
from newsloom.sources.table import Table
from newsloom.sources.workspace import (
    IterationState,
    materialize,
    scratch,
    get_shared_folder,
    staged,
)
from tests.support import collect_sorted_tuples

SCHEMA = struct_of(id=LONG, value=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, key=["id"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_new_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert collect_sorted_tuples(table.read()) == []


def test_writes_apply_in_order(table, rows):
    table.append(rows((1, "a"), (1, "b"), (2, "a"), (None, "a")))
    table.upsert(rows((1, "c"), (None, "c")))
    assert table.append_missing(rows((None, "d"), (2, "d"), (3, "d"))) == 1
    assert collect_sorted_tuples(table.read()) == [
        (None, "c"),
        (1, "c"),
        (2, "a"),
        (3, "d"),
    ]

    snapshot_df = table.read()
    table.replace(rows())
    assert collect_sorted_tuples(table.read()) == []
    assert snapshot_df.count() == 4
    assert len(table.unused_folders()) == 3


def test_failed_or_rejected_write_is_not_committed(spark, table, rows):
    def reject_write(written_df):
        raise ValueError(f"{written_df.count()} row")

    table.append(rows((1, "a")))
    failing_col = when(col("id") == 7, raise_error("stop")).otherwise("b")
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(8).withColumn("value", failing_col))
    with pytest.raises(ValueError, match="1 row"):
        table.replace(rows((2, "c")), audit=reject_write)
    assert collect_sorted_tuples(table.read()) == [(1, "a")]


def test_tagged_write_is_idempotent(table, rows):
    table.append(rows((1, "a")), tag="first")
    assert [table.append(rows((2, "b")), tag="second") for _ in range(2)] == [1, 0]
    assert collect_sorted_tuples(table.read(before="second")) == [(1, "a")]
    assert collect_sorted_tuples(table.written_by("second")) == [(2, "b")]


def test_upserts_over_limit_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_OPEN_UPSERTS", 2)
    for i in range(3):
        table.upsert(rows((0, str(i)), (i + 1, "own")))
    assert collect_sorted_tuples(table.read()) == [
        (0, "2"),
        (1, "own"),
        (2, "own"),
        (3, "own"),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1


def test_small_upserts_do_not_rewrite_large_table(spark, table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_OPEN_UPSERTS", 2)
    table.upsert(spark.range(5_000).selectExpr("id", "md5(string(id)) AS value"))
    base_files = set(table.read().inputFiles())
    for i in range(4):
        table.upsert(rows((0, str(i)), (i + 1, "own")))
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == len(base_files) + 1
    )
    assert collect_sorted_tuples(table.read().filter("id < 5")) == [
        (0, "3"),
        *((n, "own") for n in range(1, 5)),
    ]
    assert table.read().count() == 5_000


def test_scratch_and_iteration_state_clean_up_temp_files(spark, shared_dir):
    with scratch():
        together(spark, lambda: materialize(spark.range(3), "fleeting"))
        state = IterationState("fleeting")
        assert state.advance(state.advance(spark.range(3))).count() == 3
        assert len(list(shared_dir.glob("*/fleeting-*"))) == 2
    assert not list(shared_dir.glob("*/fleeting-*"))


def test_intermediate_results_are_written_to_shared_folder(spark, shared_dir):
    materialized_df = materialize(spark.range(3), "kept")
    assert all(str(shared_dir) in path for path in materialized_df.inputFiles())
    with staged(materialized_df, "passing") as staged_df:
        assert staged_df.count() == 3
        assert list(shared_dir.glob("*/passing-*"))
    assert not list(shared_dir.glob("*/passing-*"))
    assert materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
