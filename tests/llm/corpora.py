"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df
from tests.compare import run_sql_definition

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Mixed CASE,\ttabs\r\nand ÉLAN, no\u00a0break, \x00 and \x1c  ",
    "漢字 🙂🙂 e\u0301 İstanbul ΟΔΟΣ",
    "x" * 50_000,
    "la " * 700,
]

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = [
    "key",
    "document",
    "size",
    "row",
    "rank",
    "spans",
    "cut",
    "counts",
    "a.b",
]


def random_words(seed: object, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of varying length, deterministically for a given seed."""
    rng = random.Random(str(seed))
    word_ids = [rng.randrange(vocabulary) for _ in range(n_words)]
    return [f"{'wé' * (1 + word_id % 7)}{word_id}" for word_id in word_ids]


def make_doc_rows(texts: Iterable[str | list[str] | None]) -> list[tuple]:
    """Build (doc_id, text) rows with IDs starting at 0. Word lists are joined with spaces."""
    return list(
        enumerate(" ".join(text) if isinstance(text, list) else text for text in texts)
    )


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append the edge-case texts, a duplicate row, a duplicate ID and rows with null IDs."""
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 9000))
    return [
        *rows,
        *edge_cases,
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[0][1]),
        (None, None),
    ]


def corpus(spark: SparkSession, rows: Iterable, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    docs = create_df(spark, rows, schema)
    return docs.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of an input table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def get_sql_rows(data_dir: str, query: Callable) -> list[tuple]:
    """Run a query's SQL definition and return the rows as tuples."""
    return list(zip(*run_sql_definition(data_dir, query.__name__).to_pydict().values()))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)
