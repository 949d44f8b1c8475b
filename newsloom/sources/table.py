"""Parquet tables with atomic commits.

Each write goes to its own folder and is committed by creating a marker with the same name in
``_commits``. Partial writes are therefore never visible, readers see a consistent snapshot while a
job runs, and committed files are never modified or deleted. Appends may run concurrently; all other
writes require exclusive access to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from newsloom.sources.files import Location

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# Tag prefix for a compaction commit, followed by the number of preceding upserts it supersedes.
_FOLDS = "folds"

# Above this many live upserts, the most recent ones are compacted to keep reads cheap.
MAX_OPEN_UPSERTS = 16

Audit = Callable[[DataFrame], None]

# A filter that depends only on the key, so it can be pushed down to each commit independently.
KeyFilter = Callable[[DataFrame], DataFrame]


class PartitionSpec(NamedTuple):
    """Hive-style ``<name>=<value>`` partitioning, where ``value`` is a SQL string expression."""

    name: str
    value: str


class Commit(NamedTuple):
    """A committed write. Its folder is named ``<number>.<mode>.<tag>-<unique suffix>``."""

    folder: str
    mode: str
    tag: str

    @classmethod
    def from_name(cls, name: str) -> Commit:
        _, mode, tag = name.rpartition("-")[0].split(".", 2)
        return cls(name, mode, tag)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


class Table:
    """A Parquet table with an explicit schema.

    A write may have a ``tag``, such as a streaming batch id. Later writes with the same tag are
    skipped, which makes replays idempotent. An ``audit`` callback receives the written rows before
    the commit and can abort it by raising. Write methods return the number of rows written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str] = (),
        layout: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.layout = layout
        self.location = Location(spark, folder)
        self._markers = self.location / "_commits"

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [Commit.from_name(name) for name in self._markers.names()]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def has_write(self, tag: str) -> bool:
        """Return whether a commit with this tag exists."""
        return any(commit.tag == tag for commit in self.commits())

    def read(
        self,
        before: str | None = None,
        only: KeyFilter | None = None,
        parts: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the commit tagged ``before``.

        ``only`` is a key filter applied before any join. ``parts`` lists the partition values to
        read; all other partitions are pruned.
        """
        return self._combine(self._live_commits(before), only, parts)

    def written_by(self, tag: str) -> DataFrame:
        """Return the rows committed with this tag, or an empty DataFrame if there are none."""
        folders = [commit.folder for commit in self.commits() if commit.tag == tag]
        return self._scan(*folders) if folders else empty_table(self.spark, self.schema)

    def append(self, df: DataFrame, tag: str = "", audit: Audit | None = None) -> int:
        """Append rows to the table."""
        return self._commit(df, APPEND, tag, audit=audit)

    def append_missing(self, df: DataFrame, only: KeyFilter | None = None) -> int:
        """Append rows whose key is not yet in the table. ``only`` limits the key lookup."""
        if not self.exists():
            return self.append(df)
        existing_keys_df = self.read(only=only).select(*self.key).alias("stored")
        return self.append(
            df.alias("other").join(existing_keys_df, self._same_key(), "left_anti")
        )

    def upsert(self, df: DataFrame, tag: str = "", audit: Audit | None = None) -> int:
        """Upsert rows by key. Only the incoming rows are written, and they are merged on read."""
        row_count = self._commit(df, UPSERT, tag, audit=audit)
        if (
            sum(commit.mode == UPSERT for commit in self._live_commits())
            > MAX_OPEN_UPSERTS
        ):
            self._fold_upserts()
        return row_count

    def replace(
        self,
        df: DataFrame,
        tag: str = "",
        lay_out: bool = False,
        audit: Audit | None = None,
    ) -> int:
        """Overwrite the table, partitioning it if ``lay_out`` is set or it is already partitioned.

        The rebalance hint yields one file per small partition and splits large ones across tasks.
        """
        base = self._live_commits()[:1] if self.layout else []
        if not (lay_out or base and self._is_laid_out(base[0].folder)):
            return self._commit(df, REPLACE, tag, audit=audit)
        partition_col, partition_expr = self.layout
        df = df.withColumn(partition_col, expr(partition_expr)).hint(
            "rebalance", partition_col
        )
        return self._commit(df, REPLACE, tag, [partition_col], audit)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes for a retention policy to delete."""
        in_use = {"_commits", *(commit.folder for commit in self._live_commits())}
        return [
            f"{self.location.uri}/{n}" for n in self.location.names() if n not in in_use
        ]

    def _fold_upserts(self) -> None:
        """Compact the latest commits into one sorted by key, stopping at a much larger commit.

        Compaction is size-tiered: a commit is rewritten only once newer commits approach its size.
        """
        commits = self._live_commits()
        sizes = [(self.location / commit.folder).size() for commit in commits]
        count = 2
        while count < len(commits) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
            count += 1
        if any(commit.mode != UPSERT for commit in commits[-count:]):
            count = len(commits)
        compacted_df = self._combine(commits[-count:]).orderBy(*self.key)
        if count < len(commits):
            self._commit(compacted_df, UPSERT, f"{_FOLDS}{count}")
        else:
            self.replace(compacted_df)

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        tag: str,
        partition_by: Sequence[str] = (),
        audit: Audit | None = None,
    ) -> int:
        history = self.commits()
        if (
            tag
            and not tag.startswith(_FOLDS)
            and any(commit.tag == tag for commit in history)
        ):
            return 0
        folder = self.location.new_folder(f"{len(history):010d}.{mode}.{tag}")
        casts = [f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self.schema]
        metrics = Observation()
        observed_df = df.selectExpr(*casts, *partition_by).observe(
            metrics, F.count("*").alias("n")
        )
        observed_df.write.partitionBy(*partition_by).parquet(folder.uri)
        row_count = metrics.get["n"]
        if row_count == 0 and mode != REPLACE:
            folder.remove()
            return 0
        if audit:
            audit(self._scan(folder.name))
        (self._markers / folder.name).create_marker()
        return row_count

    def _live_commits(self, before: str | None = None) -> list[Commit]:
        live_commits: list[Commit] = []
        for commit in self.commits():
            if commit.tag == before:
                break
            if commit.mode == REPLACE:
                live_commits.clear()
            elif commit.tag.startswith(_FOLDS):
                del live_commits[-int(commit.tag.removeprefix(_FOLDS)) :]
            live_commits.append(commit)
        return live_commits

    def _combine(
        self,
        commits: Sequence[Commit],
        only: KeyFilter | None = None,
        parts: Sequence[str] | None = None,
    ) -> DataFrame:
        def scan_layer(
            layer: Sequence[Commit], parts: Sequence[str] | None = None
        ) -> DataFrame:
            folders = [commit.folder for commit in layer]
            df = (
                self._scan(*folders)
                if parts is None
                else self._scan_parts(folders, parts)
            )
            return only(df) if only else df

        layers: list[list[Commit]] = []
        for commit in commits:
            if commit.mode == UPSERT or not layers:
                layers.append([])
            layers[-1].append(commit)
        scans = [scan_layer(layer, parts) for layer in layers]
        if len(scans) <= 1:
            return scans[0] if scans else empty_table(self.spark, self.schema)

        # Each upsert starts a new layer and supersedes rows with the same key in earlier layers.
        stored_df = _stack(scans).alias("stored")
        upserts_df = _stack(
            [scan_layer(layer[:1]) for layer in layers[1:]], first_layer=1
        )
        latest_df = upserts_df.groupBy(*self.key).agg(F.max("_layer").alias("_layer"))
        is_superseded = [*self._same_key(), col("stored._layer") < col("other._layer")]
        return stored_df.join(
            latest_df.alias("other"), is_superseded, "left_anti"
        ).drop("_layer")

    def _scan(self, *folders: str) -> DataFrame:
        paths = [f"{self.location.uri}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _scan_parts(self, folders: Sequence[str], parts: Sequence[str]) -> DataFrame:
        """Read ``parts``. Only the base commit can be partitioned; others are filtered by row."""
        partition_col, partition_expr = self.layout
        scans = []
        if self._is_laid_out(folders[0]):
            reader = self.spark.read.schema(
                StructType([*self.schema]).add(partition_col, "string")
            )
            base_df = reader.parquet(f"{self.location.uri}/{folders[0]}")
            scans.append(
                base_df.filter(col(partition_col).isin(*parts)).drop(partition_col)
            )
        if unpartitioned := folders[len(scans) :]:
            scans.append(
                self._scan(*unpartitioned).filter(expr(partition_expr).isin(*parts))
            )
        return reduce(DataFrame.unionByName, scans)

    def _is_laid_out(self, folder: str) -> bool:
        return any(
            n.startswith(f"{self.layout.name}=")
            for n in (self.location / folder).names()
        )

    def _same_key(self) -> list[Column]:
        return [
            col(f"stored.{name}").eqNullSafe(col(f"other.{name}")) for name in self.key
        ]


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = Table(df.sparkSession, folder, df.schema)
    table.replace(df)
    return table.read()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot that ``publish`` wrote to ``folder``, inferring its schema."""
    commits = Table(spark, folder, StructType()).commits()
    if not commits or commits[-1].mode != REPLACE:
        raise FileNotFoundError(f"there is no published table in {folder}")
    return spark.read.parquet(f"{folder}/{commits[-1].folder}")


def _stack(layers: Sequence[DataFrame], first_layer: int = 0) -> DataFrame:
    indexed_layers = [
        layer.withColumn("_layer", lit(index))
        for index, layer in enumerate(layers, first_layer)
    ]
    return reduce(DataFrame.unionByName, indexed_layers)
