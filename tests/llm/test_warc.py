"""Tests for the WARC data source and archiver. All pages, URLs and corrupt files are synthetic."""

import gzip
import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from newsloom.llm import queries, queries_sql
from newsloom.llm.warc import archive_pages, describe_archive, read_warc
from newsloom.llm.warc_records import encode_record
from newsloom.llm.warc_source import WarcSource
from tests.llm.support import PAGES_SCHEMA, frame, prose, run_sql
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_final_plan,
    collect_sorted_tuples,
)

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n long\r\n"
    b"Content-Type: application/http\r\nContent-Length: 25\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1\r\n\r\n",
]


def make_local_reader(path, **options):
    source = WarcSource({"path": str(path), **options})
    return source.reader(StructType.fromDDL(source.schema()))


def read_all(reader, column):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [value for batch in batches for value in batch[column].to_pylist()]


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    nested = b"".join(THIRD_PARTY_RECORDS).decode() + prose(300_000)
    htmls = [
        (None, large),
        (1, large),
        (1, large),
        (2, None),
        (3, ""),
        (4, small),
        (5, small),
    ]
    htmls += [(6, nested), (7, large), (7, large)]
    urls = {2: None, 3: "http://a.example/\r\nWARC-Type: x"}
    rows = [
        (page_id, urls.get(page_id, "http://é.example/"), html)
        for page_id, html in htmls
    ]
    archive_pages(frame(spark, rows, PAGES_SCHEMA), str(tmp_path))

    revisits = {1: ("revisit", 7)}
    payloads = [(page_id, (html or "").encode()) for page_id, html in htmls]
    assert collect_sorted_tuples(describe_archive(spark, str(tmp_path))) == [
        (
            n,
            len(body),
            hashlib.sha1(body).hexdigest(),
            *revisits.get(n, ("response", None)),
        )
        for n, body in payloads
    ]
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert warc_bytes.count(large.encode()) == 3
    assert b"about:blank" in warc_bytes and b"/%0D%0AWARC-Type: x" in warc_bytes


def test_empty_input(spark, tmp_path):
    archive_pages(frame(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert describe_archive(spark, str(tmp_path / "new")).isEmpty()


def test_reads_and_filters_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / f"part-{'0' * 32}.warc.gz").write_bytes(b"left by a lost task")
    records_df = read_warc(spark, str(tmp_path))
    responses_df = read_warc(spark, str(tmp_path), col("record_type") == "response")
    assert (
        collect_sorted_tuples(responses_df, "target_uri", "payload")
        == [("http://a.example/ long", b"WARC/1")] * 3
    )
    assert not re.search("Filter .*record_type", get_final_plan(responses_df))
    assert records_df.filter("record_type = 'warcinfo'").count() == 3
    assert (
        collect_sorted_tuples(records_df, "record_type")
        == [("response",)] * 3 + [("warcinfo",)] * 3
    )


@pytest.mark.parametrize(
    "condition, expected",
    [
        (api.In(("record_type",), ("warcinfo", None)), ["warcinfo"]),
        (api.Not(api.In(("record_type",), ("warcinfo", None))), []),
        (api.Not(api.StringStartsWith(("target_uri",), "ftp")), ["response"]),
        (api.IsNull(("target_uri",)), ["warcinfo"]),
        (api.GreaterThan(("content_length",), 4), ["response"]),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(spark, tmp_path, condition, expected):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    reader = make_local_reader(tmp_path / "a.warc")
    payload_filter = api.IsNotNull(("payload",))
    assert list(reader.pushFilters([condition, payload_filter])) == [payload_filter]
    assert read_all(reader, "record_type") == expected


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    resource_record = encode_record({"WARC-Type": "resource"}, prose(5_000).encode())
    corrupted = resource_record[:2_000] + b"\xff" * (len(resource_record) - 2_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + encode_record({"WARC-Type": "metadata"}, b"ok")
    )
    reader = make_local_reader(tmp_path)
    reader.pushFilters([api.EqualTo(("record_type",), "metadata")])
    assert read_all(reader, "payload") == [b"ok"]
    assert read_all(make_local_reader(tmp_path, payloads="false"), "payload") == [
        None,
        None,
    ]
    with pytest.raises(Exception, match="decompressing|shorter"):
        read_all(make_local_reader(tmp_path), "payload")


def test_splits_large_file_at_record_boundaries(spark, tmp_path):
    writer = WarcSource({"path": str(tmp_path), "splitBytes": "500"}).writer(
        None, False
    )
    payloads = [prose(40, seed).encode() for seed in range(50)]
    writer.commit([writer.write(iter([pa.record_batch({"payload": payloads})]))])
    reader = make_local_reader(tmp_path, partitionBytes="2000")
    assert 3 < len(reader.partitions()) < 10
    assert read_all(reader, "payload") == payloads


def test_read_fails_on_truncated_archive(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS)[:-10])
    with pytest.raises(ValueError, match="shorter"):
        read_all(make_local_reader(tmp_path), "payload")


def test_query_matches_reference_sql(spark, sample_dir):
    actual = collect_dicts(queries.archived_pages(spark, sample_dir))
    assert_same_rows(actual, run_sql(sample_dir, queries_sql.ARCHIVED_PAGES))
