import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from newsloom.llm import queries, recipe, tokenizing
from newsloom.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from newsloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, frame, prose, run_sql
from tests.support import collect_sorted_tuples

RNG = np.random.default_rng(0)
BLOCKS = {
    "empty": np.zeros(0, int),
    "one id": np.array([MAX_ID]),
    "constant": np.full(5_000, 7),
    "uneven lanes": RNG.integers(0, 3, 513),
    "uniform": RNG.integers(0, MAX_ID + 1, 300_000),
    "skewed": RNG.zipf(1.3, 200_000) % 50_000,
}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(recipe.tokenizer_path())


@pytest.mark.parametrize("name", BLOCKS)
def test_block_round_trip_is_lossless(name):
    assert decode_block(encode_block(BLOCKS[name])).tolist() == BLOCKS[name].tolist()


def test_compresses_patterns_of_each_context_order():
    def bits_per_token(ids):
        return 8 * len(encode_block(np.array(ids))) / len(ids)

    second_order_ids = [0, 1]
    while len(second_order_ids) < 100_000:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 31)
    assert len(set(zip(second_order_ids, second_order_ids[1:]))) > 200
    assert bits_per_token(RNG.choice(2, 100_000, p=[0.9, 0.1]) * 999) < 0.9
    assert bits_per_token(np.tile(RNG.permutation(251), 400)) < 0.5
    assert bits_per_token(second_order_ids) < 0.5


def test_detects_truncated_and_corrupt_blocks():
    """Check that truncation or a bit flip at any byte offset makes decoding fail."""
    block = encode_block(BLOCKS["uneven lanes"])
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("file", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(monkeypatch, file):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED", 3_000)
    tokenizer_json = Path(recipe.tokenizer_path()).with_name(file).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.TextEncoder(tokenizer_json)
    rng = random.Random(1)
    parts = [*"ab1A.,'s   \n\té×宇🚀 \u0085 \x1c\x7f", "'ll", "...", "<|endoftext|>"]
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_000)]
        ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tokenizer, tmp_path):
    rows = [*EDGE_CASE_ROWS, (9, prose(50_000)), (8, "twice"), (8, "twice")]
    rows += [(n, prose(20, seed=n)) for n in range(200, 100, -1)]
    output_dir = str(tmp_path / "a b%20")
    docs_df = frame(spark, [*rows, (None, "first")])
    write_token_files(docs_df, output_dir, recipe.tokenizer_path(), block_bytes=500)
    # Simulate an orphaned shard from a failed task.
    Path(output_dir, "shards", "000000-lost.ids").write_bytes(b"unfinished")

    sorted_rows = [(None, "first"), *sorted(rows)]
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    assert collect_sorted_tuples(read_token_files(spark, output_dir)) == [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), offset, token_ids in zip(sorted_rows, offsets, ids)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, recipe.tokenizer_path())


def test_read_fails_on_corrupt_shard(spark, tmp_path):
    write_token_files(
        frame(spark, [(1, "text")]), str(tmp_path), recipe.tokenizer_path()
    )
    (shard,) = tmp_path.glob("shards/*")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark):
    assert queries.encode_and_verify(frame(spark, [])).isEmpty()


def test_query_matches_reference_tokenizer(spark, tokenizer, sample_dir):
    docs = run_sql(sample_dir, "FROM documents ORDER BY doc_id")
    encodings = tokenizer.encode_batch(
        [row["text"] for row in docs], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, ids), initial=0)
    doc_ids = [row["doc_id"] for row in docs]
    expected = list(zip(doc_ids, offsets, map(len, ids), map(zlib.crc32, ids)))
    assert collect_sorted_tuples(queries.token_ids(spark, sample_dir)) == expected
