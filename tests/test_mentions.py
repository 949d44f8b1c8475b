"""Test mention offsets on synthetic texts, including phrases that start with special characters."""

import random
import re

import pyarrow as pa

from newsloom.operators.entities import mentions
from tests.support import collect_sorted_tuples

PHRASES = ["A", "A b", "b", " A", "]A", "\\", "^-", "\nb", "A.A"]


def test_offsets_match_left_to_right_regex_scan(spark):
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices("AAbb  _.]\\^-\n", k=length)) for length in range(200)),
    ]
    longest_first_pattern = "|".join(
        map(re.escape, sorted(PHRASES, key=len, reverse=True))
    )
    expected = [
        (item_id, match.start() + 1, match[0])
        for item_id, text in enumerate(texts)
        for match in re.finditer(
            rf"(?<!\w)(?:{longest_first_pattern})(?!\w)", text or ""
        )
    ]
    items = pa.table(
        {"feed": ["blogs"] * len(texts), "id": range(len(texts)), "summary": texts}
    )
    gazetteer = pa.table({"phrase": PHRASES, "entity_type": ["GPE"] * len(PHRASES)})
    mentions_df = mentions(
        spark.createDataFrame(items), spark.createDataFrame(gazetteer)
    )
    assert {phrase for *_, phrase in expected} == set(PHRASES)
    assert collect_sorted_tuples(mentions_df, "id", "start_pos", "phrase") == expected
