import random

import pyarrow as pa
import pytest

from newsloom.llm import queries, queries_sql, substring_dedup
from newsloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_ROWS, frame, prose, run_sql, split_words
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


def deduplicate_brute_force(rows, window):
    def enumerate_windows(text):
        words = split_words(text)
        return enumerate(zip(*(words[n:] for n in range(window))))

    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: -row[0]):
        min_doc_ids.update((passage, doc_id) for _, passage in enumerate_windows(text))
    for doc_id, text in rows:
        starts = [
            n for n, passage in enumerate_windows(text) if min_doc_ids[passage] < doc_id
        ]
        removed_indices = {n + k for n in starts for k in range(window)}
        kept_words = [
            word for n, word in enumerate(split_words(text)) if n not in removed_indices
        ]
        yield doc_id, len(kept_words) + len(removed_indices), len(
            removed_indices
        ), " ".join(kept_words)


@pytest.mark.parametrize("window, partitions", [(1, 1), (4, 1), (4, 7)])
def test_matches_brute_force_on_heavily_duplicated_text(spark, window, partitions):
    rows = [(n * 8, prose(n % 40, seed=n, vocabulary=5)) for n in range(1, 60)]
    rows += (
        EDGE_CASE_ROWS + rows[:3] + [(900, "x " * 50), (901, "y " + "x " * 70 + "y")]
    )
    random.Random(1).shuffle(rows)
    deduped_df = remove_repeated_passages(
        frame(spark, rows, partitions=partitions), window, False
    )
    assert collect_sorted_tuples(deduped_df.drop("removed")) == sorted(
        deduplicate_brute_force(rows, window)
    )


def test_merges_removed_intervals_and_preserves_whitespace(spark, as_on_a_cluster):
    passage = prose(20, seed=1)
    long_text = prose(100_000, seed=2)
    rows = [
        (1, passage),
        (2, f"Title\n\n{passage} {passage}\nmid\tdle {passage}"),
        (None, passage),
    ]
    deduped_df = remove_repeated_passages(
        frame(spark, [*rows, (3, f"{long_text} {passage}")])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "removed", "text") == [
        (None, [], passage),
        (1, [], passage),
        (2, [(1, 41), (43, 63)], "Title\n\nmid\tdle "),
        (3, [(100_000, 100_020)], f"{long_text} "),
    ]


def test_distinct_windows_with_colliding_hashes_use_separate_buckets(monkeypatch):
    # Each word is an integer that hashes to itself, chosen so that all window hashes collide.
    monkeypatch.setattr(substring_dedup, "xxh3_64_intdigest", int)
    texts = [b"%d %d" % (n * substring_dedup._BASE % 2**64, 20 - n) for n in range(20)]
    batches = [
        pa.record_batch({"doc_id": [n], "text": [text]}) for n, text in enumerate(texts)
    ]
    emitted = pa.Table.from_batches(
        substring_dedup._emit_window_hashes(batches, window=2, buckets=10**6)
    )
    assert len(emitted["hashes"].unique()) == 1 and len(
        emitted["bucket"].unique()
    ) == len(texts)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert collect_sorted_tuples(remove_repeated_passages(frame(spark, rows))) == [
        (1, 0, 0, [], "")
    ] * len(rows)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = collect_dicts(queries.repeated_passages(spark, sample_dir))
    assert_same_rows(actual, run_sql(sample_dir, queries_sql.REPEATED_PASSAGES))
