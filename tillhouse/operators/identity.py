"""Surrogate key generation, row hashes and table checksums."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def get_max_id(df: DataFrame, id_column: str) -> int | None:
    """Return the maximum id, or None for an empty table."""
    return df.selectExpr(f"max({id_column})").first()[0]


def with_surrogate_keys(
    df: DataFrame, id_column: str, max_existing_id: int | None
) -> DataFrame:
    """Add a unique positive id greater than ``max_existing_id``, without a shuffle or an extra pass.

    Each partition uses its own id range, so ids are not consecutive. Write the result before using it:
    the ids are nondeterministic and may change if the DataFrame is recomputed.
    """
    return df.selectExpr(
        f"monotonically_increasing_id() + {max(max_existing_id or 0, 0) + 1}L AS {id_column}",
        "*",
    )


def row_hash(columns: Iterable[str]) -> str:
    """Return a SQL expression that hashes a row, independent of column order."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    return f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in sorted(columns))})"


def checksum_expr(hash_expr: str) -> str:
    """Return a SQL aggregate of row hashes that is independent of row order but sensitive to duplicates."""
    return f"sum(CAST({hash_expr} AS decimal(28,0)))"


def fingerprint(df: DataFrame) -> tuple:
    """Return a table's row count and checksum, for comparison with another table."""
    return tuple(df.selectExpr("count(*)", checksum_expr(row_hash(df.columns))).first())
