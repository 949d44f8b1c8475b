"""Store a corpus as compressed token ids in binary shard files, ordered by document id.

Each shard, ``shards/<number>-<attempt>.ids``, is a sequence of ``range_coder`` blocks that contain
whole documents. The Parquet table ``index`` records each block's file and byte offset, its document
ids and lengths, and its global token offset. The index is written last and references only files
from successful task attempts, so losing an executor does not affect the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from newsloom.llm.arrays import (
    Batches,
    limit_arrow_batch_bytes,
    chunks,
    lengths_to_offsets,
    packed,
)
from newsloom.llm.documents import doc_id, estimate_num_partitions, text_or_empty
from newsloom.llm.range_coder import decode_block, encode_block
from newsloom.llm.storage import resolve_filesystem
from newsloom.llm.tokenizing import TextEncoder
from newsloom.operators.ordering import with_running_total
from newsloom.sources.files import Location
from newsloom.sources.workspace import materialize

END_ID = 0

# Bytes of input text per shard and per block.
SHARD_BYTES = 160 * 2**20
BLOCK_BYTES = 5 * 2**20

_BLOCKS_PER_READ = 8
_BLOCK_INDEX_SCHEMA = (
    "shard int, file string, offset long, n_bytes long, n_ids long, "
    "doc_ids array<long>, lengths array<long>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder.

    Null or empty text produces only ``end_id``. A text that exceeds the block size gets an
    oversized block. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows are all written, ties on
    document id are ordered by text, and null ids sort first. Empty input produces an empty index.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.holds("index"):
        raise FileExistsError(f"{folder} already holds token files")
    write_shard = partial(
        _write_shard,
        folder=f"{target.uri}/shards",
        tokenizer=spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8")),
        end_id=end_id,
        block_bytes=block_bytes,
    )
    blocks = (
        docs.select(doc_id(), "text")
        .repartitionByRange(estimate_num_partitions(docs, shard_bytes), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", make_valid_utf8(text_or_empty()).cast("binary"))
        .mapInArrow(write_shard, _BLOCK_INDEX_SCHEMA)
    )
    with limit_arrow_batch_bytes(spark, block_bytes):
        blocks = materialize(blocks, "blocks")
    index = with_running_total(blocks, [], ["shard", "offset"], col("n_ids"), "start")
    index.withColumn("start", col("start") - col("n_ids")).write.parquet(
        f"{target.uri}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end-of-document token. A corrupt block fails the read.
    """
    uri = Location(spark, folder).uri
    index = spark.read.parquet(f"{uri}/index")
    num_partitions = max(
        index.count() // _BLOCKS_PER_READ, spark.sparkContext.defaultParallelism
    )
    return index.repartition(num_partitions).mapInArrow(
        partial(_read_blocks, folder=f"{uri}/shards"),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    batches: Batches, folder: str, tokenizer: Broadcast, end_id: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    filename = f"{shard_id:06d}-{uuid.uuid4().hex}.ids"
    fs, path = resolve_filesystem(folder)
    with ExitStack() as stack:
        out = None
        for chunk in chunks(batches, "text", block_bytes):
            if out is None:
                encoder = TextEncoder(tokenizer.value)
                fs.create_dir(path)
                out = stack.enter_context(fs.open_output_stream(f"{path}/{filename}"))
            token_ids, offsets = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "shard": pa.array([shard_id], pa.int32()),
                    "file": [filename],
                    "offset": [out.tell()],
                    "n_bytes": [out.write(encode_block(token_ids))],
                    "n_ids": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, chunk.num_rows], chunk["doc_id"]
                    ),
                    "lengths": [np.diff(offsets) + 1],
                }
            )


def _read_blocks(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(folder)
    for batch in batches:
        for block in batch.to_pylist():
            with fs.open_input_file(f"{path}/{block['file']}") as shard:
                token_ids = decode_block(
                    shard.read_at(block["n_bytes"], block["offset"])
                )
            offsets = lengths_to_offsets(block["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": packed(token_ids.reshape(offsets[-1]), offsets),
                }
            )
