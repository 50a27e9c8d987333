"""Small synthetic test documents, including edge-case rows that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.literals import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "ids",
    "digest",
    "start",
    "spans",
    "score",
    "keep",
    "shard",
    "block",
    "text_no",
    "size",
    "doc_key",
    "part",
]


def random_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate a text of synthetic lowercase words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(num_words))


def word(number: int) -> str:
    syllables = ["ka", "lo", "mi", "nu", "pé", "ra", "si", "to", "ve", "zu"]
    return "".join(syllables[int(digit)] for digit in str(number))


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null and empty texts, null and duplicate ids, a duplicate row, and a long text."""
    duplicate_row = (first_id + 4, random_text(-1, 30))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t"),
        (first_id + 3, random_text(-2, 30_000, 90_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 4, random_text(-3, 30, 5000)),
        (None, random_text(-4, 30, 7000)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    df = literal_table(spark, list(rows), "doc_id long, text string").repartition(3)
    return df.selectExpr(
        "*",
        "CAST(NULL AS string) AS lang",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
    )


def row_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, converting nested lists to hashable values."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(_to_hashable(row) for row in rows)


def _to_hashable(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
