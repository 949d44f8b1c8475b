import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from newsloom.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    frame,
    prose,
    run_sql,
    split_words,
)
from tests.support import collect_sorted_tuples

LONG_TEXT = prose(70_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (7, "ONE  two"),
    (10, LONG_TEXT),
    (11, LONG_TEXT + " more"),
    *[(20, "a b c d")] * 2,
]


def fingerprint(text, shingle_size=3):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(words[n : n + shingle_size]).encode(), 42):064b}"
        for n in starts
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def components(fingerprints):
    """Map each ID to the smallest ID in its connected component using label propagation."""
    labels = {doc_id: doc_id for doc_id in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_groups_match_brute_force_on_edge_cases(spark):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in ROWS}
    group_ids = components(fingerprints)
    null_id_row, *actual = collect_sorted_tuples(
        simhash.near_duplicate_groups(frame(spark, [*ROWS, (None, "one")]))
    )
    assert [
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ] == sorted((doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id, _ in ROWS)
    assert (null_id_row[2], group_ids[3], group_ids[7], group_ids[11]) == (4, 1, 5, 10)


@pytest.mark.parametrize("distance, max_bucket", [(0, 4), (2, 4), (3, 16)])
def test_finds_all_pairs_in_oversized_buckets(spark, distance, max_bucket):
    rng = random.Random(distance)
    varying_bits = [0, 1, 5, 10, 15, 20, 21, 35, 40, 62]
    values = {
        sum(rng.getrandbits(1) << bit for bit in varying_bits) for _ in range(300)
    }
    values |= {value - 2**63 for value in list(values)[:50]} | {-1, -2}
    pairs = combinations(sorted(values), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values] * 2, "fingerprint long"
    )
    assert (
        collect_sorted_tuples(
            simhash.find_hamming_pairs(fingerprints_df, distance, max_bucket)
        )
        == expected
    )


def test_deduplication_preserves_one_row_per_group(spark):
    docs_df = frame(spark, ROWS)
    assert_rows_preserved(
        simhash.drop_near_duplicates(docs_df), docs_df, [1, 4, 5, -6, 2**40, 10, 20]
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(frame(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    docs = run_sql(sample_dir, "FROM documents")
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", group_id)
        for n, group_id in sorted(components(fingerprints).items())
    ]
    assert collect_sorted_tuples(queries.near_duplicates(spark, sample_dir)) == expected
