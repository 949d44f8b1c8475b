"""The ``warc`` Spark data source.

The reader plans partitions of about ``partitionBytes``, evaluates pushed-down predicates on each
record's headers, and decodes only the blocks of matching records. ``payloads=false`` skips block
decoding. ``fields=Name,...`` exposes extra headers as columns, which also support pushdown.
Spark 4.1 retains the most recently pushed predicates across all uses of a loaded DataFrame, so
reload it for each query or use ``warc.read_warc``.

The writer produces one ``.warc.gz`` per task and commits by writing a manifest, which lists the
files from successful task attempts and their split offsets.
"""

from __future__ import annotations

import io
import json
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.llm.storage import resolve_filesystem
from newsloom.llm.warc_records import encode_record, scan

PARTITION_BYTES = 16 * 2**20

# Standard WARC headers exposed as columns.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_SPLIT_BYTES = 4 * 2**20
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 4_096
_ARCHIVE_PATTERN = re.compile(r"[^._].*\.warc(\.gz)?")
_PART_FILE_PATTERN = re.compile(r"part-[0-9a-f]{32}\.warc\.gz")
_MANIFEST_PATTERN = re.compile(r"_manifest-[0-9a-f]{32}\.json")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, options: value in options
    or (None if None in options else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

Predicate = Callable[[Mapping[str, object]], bool | None]


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        header_ddl = "".join(
            f"`{column}` string, " for column in _header_columns(self.options)
        )
        return (
            f"{header_ddl}content_length long, headers map<string, string>, "
            "http_headers string, payload binary, file string"
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


@dataclass
class WarcPartition(api.InputPartition):
    """The file splits read by one task, as (path, start byte, end byte) tuples."""

    value: list[tuple[str, int, int]]


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema = to_arrow_schema(schema)
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._columns = {
            column: name.lower() for column, name in _header_columns(options).items()
        }
        self._predicates: list[Predicate] = []

    def pushFilters(self, filters: Sequence[api.Filter]) -> Iterable[api.Filter]:
        unsupported_filters = []
        for condition in filters:
            if predicate := _compile_predicate(
                condition, [*self._columns, "content_length"]
            ):
                self._predicates.append(predicate)
            else:
                unsupported_filters.append(condition)
        return unsupported_filters

    def partitions(self) -> list[WarcPartition]:
        """Plan partitions by combining small files and splitting large ones at manifest offsets."""
        partitions, size = [WarcPartition([])], 0
        for path, offsets in _list_archives(self._path):
            for start, end in pairwise(offsets):
                if size and size + end - start > self._partition_bytes:
                    partitions.append(WarcPartition([]))
                    size = 0
                partitions[-1].value.append((path, start, end))
                size += end - start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(self._rows(*split) for split in partition.value):
            rows.append(row)
            size += len(row.get("payload", b""))
            if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        with io.BufferedReader(
            resolve_filesystem(self._path)[0].open_input_file(path), 2**18
        ) as file:
            for headers, read_block in scan(file, start, end):
                row = {
                    column: headers.get(name) for column, name in self._columns.items()
                }
                row["content_length"] = int(headers["content-length"])
                if all(predicate(row) for predicate in self._predicates):
                    row.update(headers=headers, file=path)
                    yield (
                        row | _split_block(read_block(), row) if self._payloads else row
                    )


@dataclass
class WrittenFile(api.WriterCommitMessage):
    name: str
    offsets: list[int]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with any of the reader's header columns, ``http_headers`` and ``payload``."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._split_bytes = int(options.get("splitBytes", _SPLIT_BYTES))
        self._columns = _header_columns(options)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        written_file = WrittenFile(f"part-{uuid.uuid4().hex}.warc.gz", [0])
        chunks = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        records = (self._record(row) for chunk in chunks for row in chunk.to_pylist())
        if first_record := next(records, None):
            fs, folder = resolve_filesystem(self._path)
            fs.create_dir(folder)
            with fs.open_output_stream(
                f"{folder}/{written_file.name}", None, 2**20
            ) as out:
                size = 0
                for record in chain([first_record], records):
                    if size - written_file.offsets[-1] >= self._split_bytes:
                        written_file.offsets.append(size)
                    size += out.write(record)
                written_file.offsets.append(size)
        return written_file

    def commit(self, messages: Sequence[WrittenFile]) -> None:
        manifest = {file.name: file.offsets for file in messages if file.offsets[-1]}
        fs, folder = resolve_filesystem(self._path)
        fs.create_dir(folder)
        path = f"{folder}/_manifest-{uuid.uuid4().hex}"
        with fs.open_output_stream(f"{path}.pending") as out:
            out.write(json.dumps(manifest).encode())
        fs.move(f"{path}.pending", f"{path}.json")

    def _record(self, row: dict) -> bytes:
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = (
                f"{row['http_headers']}\r\n\r\n".encode("latin-1", "replace") + block
            )
        headers = {name: row.get(column) for column, name in self._columns.items()}
        return encode_record(headers, block)


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = [
        name.strip() for name in options.get("fields", "").split(",") if name.strip()
    ]
    return HEADERS | {name.lower().replace("-", "_"): name for name in extra_headers}


def _list_archives(location: str) -> Iterator[tuple[str, list[int]]]:
    """Yield each archive at or under a path with its split offsets, skipping uncommitted files."""
    fs, path = resolve_filesystem(location)
    path_info = fs.get_file_info(path)
    if path_info.is_file:
        yield path, [0, path_info.size]
        return
    listing = fs.get_file_info(FileSelector(path, recursive=True))
    committed = {}
    for file in listing:
        if _MANIFEST_PATTERN.fullmatch(file.base_name):
            with fs.open_input_stream(file.path) as manifest:
                committed.update(json.load(manifest))
    for file in sorted(listing, key=lambda file: file.path):
        name = file.base_name
        if name in committed:
            yield file.path, committed[name]
        elif (
            file.is_file
            and _ARCHIVE_PATTERN.fullmatch(name)
            and not _PART_FILE_PATTERN.fullmatch(name)
        ):
            yield file.path, [0, file.size]


def _split_block(block: bytes, row: Mapping[str, object]) -> dict[str, object]:
    """Split a block into its payload and, if present, the leading HTTP status line and headers."""
    if not (row["content_type"] or "").startswith("application/http"):
        return {"payload": block}
    header_bytes, *body = _HTTP_HEADER_END_PATTERN.split(block, maxsplit=1)
    return {"http_headers": header_bytes.decode("latin-1"), "payload": b"".join(body)}


def _compile_predicate(
    condition: api.Filter, columns: Sequence[str]
) -> Predicate | None:
    """Compile a filter on header columns into a predicate, or return None if it is unsupported.

    The predicate follows SQL three-valued logic, returning None for unknown.
    """
    if isinstance(condition, api.Not):
        child_predicate = _compile_predicate(condition.child, columns)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    column, *nested_fields = condition.attribute
    if nested_fields or column not in columns:
        return None
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return lambda row: (row[column] is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return lambda row: row[column] == condition.value
    if compare := _COMPARISONS.get(type(condition)):
        return lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    return None
