import random

import pytest

from newsloom.operators import topics
from tests.support import get_final_plan, table, collect_sorted_tuples


@pytest.mark.parametrize("count", [topics.MAX_INLINE_RULES, 301, 3_000])
def test_matches_any_number_of_rules_in_single_pass(spark, count):
    rng = random.Random(count)

    def make_random_text(length):
        return "".join(rng.choices("abc .", k=length))

    rules = [
        (n, make_random_text(rng.randint(3, 7)), f"topic {n % 9}")
        for n in range(count - 1)
    ]
    rules.append((count, "", "any text"))
    texts = [
        None,
        "",
        *(make_random_text(rng.randrange(30)).upper() for _ in range(200)),
    ]
    matches_per_text = [
        [r for r in rules if text is not None and r[1] in text.lower()]
        for text in texts
    ]

    items_df = spark.createDataFrame(enumerate(texts), "id long, summary string")
    rules_df = table(spark, "topic_rules", rng.sample(rules, count))
    result_df = topics.with_topic(items_df, ["id"], rules_df)
    assert collect_sorted_tuples(result_df, "id", "rule_no", "topic") == [
        (n, *(matches[0][::2] if matches else (None, "Others")))
        for n, matches in enumerate(matches_per_text)
    ]
    assert "Generate" not in get_final_plan(
        result_df
    ) and "Exchange" not in get_final_plan(result_df)
    audit = collect_sorted_tuples(
        topics.audit_rules(items_df, ["id"], rules_df), "rule_no", "matched"
    )
    assert audit == [
        (rule[0], sum(rule in matches for matches in matches_per_text))
        for rule in rules
    ]
