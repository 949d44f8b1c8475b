import random
import re
import sys
import unicodedata

import pytest
from pyspark.sql.functions import lit

from newsloom.functions import text
from tests.support import evaluate_expression, to_ascii


def test_fold_ascii_matches_python_for_all_assigned_characters(spark):
    assigned_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs", "Co")
    ]
    random.Random(1).shuffle(assigned_chars)
    texts = [
        "".join(assigned_chars[start : start + 50])
        for start in range(0, len(assigned_chars), 50)
    ]
    assert evaluate_expression(spark, text.fold_ascii, texts) == list(
        map(to_ascii, texts)
    )


def test_fold_ascii_preserves_nulls_and_ascii(spark):
    cases = {
        None: None,
        "": "",
        " A\tb\r\n\x00 ": " A\tb\r\n\x00 ",
        "ﬁn ½… 𝐀™ é": "fin 12... ATM e",
        "ß“—”한🚀": "",
    }
    assert evaluate_expression(spark, text.fold_ascii, cases) == list(cases.values())


def test_words_have_at_least_two_characters(spark):
    actual = evaluate_expression(spark, text.words, ["K-37B a x_y, It's 42.", "", None])
    assert actual == [["37b", "x_y", "it", "42"], [], None]


def test_capitalised_runs_match_reference_regex(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ABab  .1", k=40)) for _ in range(500)]
    expected = [
        re.findall(r"[A-Z][A-Za-z]+(?: [A-Z][A-Za-z]+)*", value) for value in texts
    ]
    assert evaluate_expression(spark, text.capitalised_runs, texts) == expected


def test_long_capitalised_run_is_not_split(spark):
    run = " ".join(["Word"] * 100_000)
    assert evaluate_expression(spark, text.capitalised_runs, [run]) == [[run]]


@pytest.mark.parametrize(
    "term, matches, misses",
    [
        ("ai", ["ai", "ai-based", "said ai"], ["said", "ai_x", "ai2"]),
        ("c++", ["c++ code"], ["c++x", "ccc"]),
        (r"a\E.", [r"a\E."], [r"a\Ex"]),
    ],
)
def test_contains_word_matches_whole_words_literally(spark, term, matches, misses):
    actual = evaluate_expression(
        spark, lambda col: text.contains_word(col, lit(term)), matches + misses
    )
    assert actual == [True] * len(matches) + [False] * len(misses)


def test_list_round_trip_normalises_whitespace_and_placeholders(spark):
    def normalise_list(col):
        return text.join_list(text.split_list(col, "None"), "None")

    actual = evaluate_expression(
        spark, normalise_list, ["a,b , ,a   ", "None  ", "", None]
    )
    assert actual == ["a, b, a", "None", "None", "None"]
