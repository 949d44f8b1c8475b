"""Small test corpora and helpers. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa

DOCS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
PAGES_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "digest fingerprint component_id keep_id score bucket chunk count row words seed doc item "
    "epoch n_tokens start ids learned original payload sha1 size key"
).split()

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "one TWO"),
    (-6, "ÉÀ İx ß 宇宙 🚀 a b \x00 \x1c end "),
    (2**40, "  Tab\tand\nline\x0bbreaks\x0cpart\rwords  "),
]


def prose(words, seed=0, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def split_words(text, lower=False):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [word.encode().lower().decode() for word in words] if lower else words


def frame(spark, rows, schema=DOCS_SCHEMA, partitions=3):
    """Build a DataFrame with nulls for omitted values and dummy columns to test name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(partitions)


def assert_rows_preserved(result_df, input_df, expected_ids):
    """Assert that the result holds exactly the expected ids, with all input columns unchanged."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        expected_ids, key=str
    )
    assert set(rows) <= set(input_df.collect())


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
