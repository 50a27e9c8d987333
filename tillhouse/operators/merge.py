"""Upserts and partition-level merges for DataFrames and stored tables."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.sources.store import TableStore


def upsert(
    existing: DataFrame, changes: DataFrame, key: str, update_columns: Collection[str]
) -> DataFrame:
    """Insert the rows of ``changes`` with new keys, and overwrite ``update_columns`` for matching keys.

    Both inputs must have the same columns and be unique on ``key``. ``action`` marks each row as inserted,
    updated or kept. Values are chosen by whether the row matched, so a null can overwrite an existing value.
    """
    old = existing.selectExpr(key, "struct(*) AS old")
    new = changes.selectExpr(key, "struct(*) AS new")

    def build_merge_expr(column: str) -> str:
        use_new_condition = (
            "new IS NOT NULL" if column in update_columns else "old IS NULL"
        )
        return (
            column
            if column == key
            else f"IF({use_new_condition}, new.{column}, old.{column}) AS {column}"
        )

    return old.join(new, key, "full").selectExpr(
        *map(build_merge_expr, existing.columns),
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS action",
    )


def partition_values(df: DataFrame, partition_by: str) -> list:
    """Collect the distinct partition values. These are months or hash buckets, so the result is small."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


def read_partitions(
    store: TableStore, name: str, template: DataFrame, partition_by: str, values: list
) -> DataFrame:
    """Read the given partitions. If the table doesn't exist, return no rows with the schema of ``template``."""
    return (
        store.read(name).where(col(partition_by).isin(values))
        if name in store
        else template.limit(0)
    )


def merge_into(
    store: TableStore,
    name: str,
    changes: DataFrame,
    partition_by: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    moving_key: str | None = None,
) -> None:
    """Merge ``changes`` into a table, rewriting only the affected partitions.

    ``merge_fn`` receives the union of those partitions' rows and the changes, and returns their new content.
    If a change can move a row between partitions, ``moving_key`` names the key column used to look up its
    previous partition; only that column is read from the other partitions.
    """
    partitions = changes.select(partition_by)
    if moving_key and name in store:
        matched_rows = store.read(name).join(
            changes.select(moving_key).distinct(), moving_key, "semi"
        )
        partitions = partitions.union(matched_rows.select(partition_by))
    affected_partitions = partition_values(partitions, partition_by)
    if affected_partitions or name not in store:
        existing = read_partitions(
            store, name, changes, partition_by, affected_partitions
        )
        store.replace_partitions(
            name,
            merge_fn(existing.unionByName(changes)),
            partition_by,
            affected_partitions,
        )
