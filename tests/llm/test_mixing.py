import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from newsloom.llm import mixing, queries
from newsloom.llm.mixing import (
    ANY,
    Mixture,
    allocate_leaf_budgets,
    mix_sources,
    sample_documents,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    frame,
    prose,
    run_sql,
    split_words,
)
from tests.support import get_final_plan, collect_sorted_tuples

LEAVES = [
    ("code", "py", "a", 1000),
    ("web", "de", "a", 1000),
    ("web", "en", "a", 10),
    ("web", "en", "b", 100),
    ("web", "en", "c", 200),
]


@pytest.mark.parametrize(
    "mixture, expected",
    [
        # The web/en/a shortfall is reallocated to the other English sources.
        (Mixture(tokens=400), [200, 100, 10, 45, 45]),
        # All English sources are exhausted, so the shortfall goes to German before code.
        (Mixture(tokens=1600), [800, 490, 10, 100, 200]),
        (Mixture({("web",): 9}, tokens=2000), [690, 1000, 10, 100, 200]),
        (
            Mixture({(ANY, "en"): 3, (ANY, ANY, "c"): 0}, tokens=400, max_epochs=2),
            [200, 50, 20, 130, 0],
        ),
        (Mixture({(ANY, "de"): 5, ("web", "de"): 0}, share=9), [1000, 0, 10, 100, 200]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, mixture, expected):
    leaves_df = spark.sql(
        f"FROM VALUES {str(LEAVES)[1:-1]} AS t(domain, lang, source, available)"
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(allocate_leaf_budgets(leaves_df, mixture))
    ] == expected


def test_partitioned_allocation_is_even_and_matches_single_window(
    spark, as_on_a_cluster, monkeypatch
):
    leaves_df = spark.range(3_000).selectExpr(
        "'web' AS domain",
        "'en' AS lang",
        "string(nullif(id, 7)) AS source",
        "id % 50 AS available",
    )
    mixture = Mixture(tokens=50_001)
    single_window_rows = collect_sorted_tuples(
        allocate_leaf_budgets(leaves_df, mixture)
    )
    monkeypatch.setattr(mixing, "MAX_WINDOW_LEAVES", 0)
    actual = collect_sorted_tuples(allocate_leaf_budgets(leaves_df, mixture))
    assert (
        actual == single_window_rows
        and sum(row[-1] for row in actual) == mixture.tokens
    )
    # A cap of 21 tokens per leaf allocates 49,140 tokens; a cap of 22 exceeds the total budget.
    assert all(min(size, 21) <= budget <= min(size, 22) for *_, size, budget in actual)


def test_each_leaf_samples_in_seeded_epoch_order_up_to_budget(spark, as_on_a_cluster):
    rows = [
        (n, prose(1 + n % 9), "en", "hot" if n < 200 else "rare") for n in range(220)
    ]
    docs_df = frame(spark, rows)
    mixture = Mixture(tokens=500, max_epochs=4, seed=5)
    sort_keys = [
        xxhash64(lit(5), lit(epoch).cast("long"), "doc_id") for epoch in range(4)
    ]
    keyed_rows = docs_df.select(
        "doc_id", "source", array(*sort_keys).alias("turns")
    ).collect()

    expected = []
    remaining_budget = {"hot": 250, "rare": 250}
    for epoch in range(4):
        for doc_id, source, _ in sorted(keyed_rows, key=lambda row: row.turns[epoch]):
            if tokens_taken := min(1 + doc_id % 9, remaining_budget[source]):
                expected.append((doc_id, epoch, tokens_taken))
                remaining_budget[source] -= tokens_taken
    mixed_df = mix_sources(docs_df, mixture, lit("web"))
    assert collect_sorted_tuples(mixed_df, "doc_id", "epoch", "tokens_taken") == sorted(
        expected
    )


def test_sampling_preserves_edge_case_rows_and_skips_empty_docs(spark):
    docs_df = frame(
        spark,
        [*EDGE_CASE_ROWS, (7, prose(100_000), "en"), (8, "a"), (8, "a"), (None, "b")],
    )
    sampled_df = sample_documents(
        docs_df, Mixture(share=5, max_epochs=2), lit(None).cast("string")
    )
    assert_rows_preserved(sampled_df, docs_df, [4, 5, -6, 2**40, 7, 8, 8, None] * 2)


def test_duplicate_rows_split_remaining_budget(spark):
    docs_df = frame(spark, [(1, prose(10))] * 2).withColumn("domain", lit("web"))
    assert (
        collect_sorted_tuples(
            mix_sources(docs_df, Mixture(tokens=6)), "n_tokens", "tokens_taken"
        )
        == [(10, 3)] * 2
    )


def test_empty_input(spark):
    assert mix_sources(frame(spark, []), Mixture(), lit("web")).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture({("web",): -1})


def test_query_matches_token_budget_and_domain_weights(spark, sample_dir):
    total = sum(
        len(split_words(row["text"])) for row in run_sql(sample_dir, "FROM documents")
    )
    mixed_df = queries.source_mixture(spark, sample_dir)
    domain_tokens = Counter()
    doc_epochs = defaultdict(list)
    for row in mixed_df.collect():
        domain_tokens[row.domain] += row.tokens_taken
        doc_epochs[row.doc_id].append(row.epoch)
    shares = {"brief": 0.1, "article": 0.6, "longform": 0.3}
    assert domain_tokens.total() == total
    assert domain_tokens == pytest.approx(
        {name: share * total for name, share in shares.items()}, abs=1
    )
    assert all(
        sorted(epochs) == [0, 1, 2][: len(epochs)] for epochs in doc_epochs.values()
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(mixed_df))
