"""Delivery tracking for idempotent loads: replayed, overlapping and extended batches never load a row twice.

A delivery is the set of staged rows that share a ``loaded_at``. The delivery log records the row count and checksum
loaded so far for each delivery, which covers the usual cases: a new delivery or an unchanged replay. The row log
records a hash of every row and is read only for changed deliveries. In those, only occurrences of a row beyond its
logged count are new. Both logs are published in the same release as the rows themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.identity import checksum_expr, row_hash
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import Tables


def _log_table_names(table: str) -> tuple[str, str]:
    return f"{table}_deliveries", f"{table}_delivered_rows"


def with_row_hash(staged: DataFrame) -> DataFrame:
    """Add the ``row_hash`` column that identifies staged rows in the row log."""
    return staged.selectExpr("*", f"{row_hash(staged.columns)} AS row_hash")


def new_rows(store: TableStore, table: str, staged: DataFrame) -> DataFrame | None:
    """Return the staged rows not yet loaded into ``table``, or None if it has a delivery log and no rows are new."""
    delivery_log, row_log = _log_table_names(table)
    if delivery_log not in store:
        return staged
    logged = store.read(delivery_log).groupBy("loaded_at")
    logged_totals = logged.agg(
        expr("sum(staged_rows) AS had_rows"), expr("sum(checksum) AS had_checksum")
    )
    compared = _delivery_totals(with_row_hash(staged)).join(
        logged_totals, "loaded_at", "left"
    )
    pending = materialize(
        compared.where(
            "had_rows IS NULL OR had_rows <> staged_rows OR had_checksum <> checksum"
        )
    )
    num_new, num_changed = pending.selectExpr(
        "count_if(had_rows IS NULL)", "count(had_rows)"
    ).first()
    new_delivery_rows = _filter_by_deliveries(pending.where("had_rows IS NULL"), staged)
    if not num_changed:
        return new_delivery_rows if num_new else None
    changed = pending.where("had_rows IS NOT NULL")
    added_rows = materialize(
        _subtract_logged_rows(
            _filter_by_deliveries(changed, staged),
            _filter_by_deliveries(changed, store.read(row_log)),
        )
    )
    return (
        new_delivery_rows.unionByName(added_rows)
        if num_new or not added_rows.isEmpty()
        else None
    )


def log_rows(store: TableStore, table: str, hashed: DataFrame) -> None:
    """Record rows from :func:`with_row_hash` in the row log and delivery log of ``table``."""
    delivery_log, row_log = _log_table_names(table)
    store.append(
        delivery_log,
        _delivery_totals(store.append(row_log, hashed.select("loaded_at", "row_hash"))),
    )


def register_new_rows(
    store: TableStore, table: str, staged: DataFrame
) -> DataFrame | None:
    """Log the :func:`new_rows` and return them for the caller to load."""
    rows = new_rows(store, table, staged)
    if rows is not None:
        log_rows(store, table, with_row_hash(rows))
    return rows


def inherit_delivery_log(
    store: TableStore, table: str, existing_tables: Tables, made_from: str
) -> None:
    """Copy the logs of the existing ``made_from`` table to a new ``table``, so those rows count as already loaded."""
    for target_log, source_log in zip(
        _log_table_names(table), _log_table_names(made_from)
    ):
        if source_log in existing_tables:
            existing_tables.copy_into(store, source_log, target_log)


def _delivery_totals(hashed: DataFrame) -> DataFrame:
    aggregates = expr("count(*) AS staged_rows"), expr(
        f"{checksum_expr('row_hash')} AS checksum"
    )
    return hashed.groupBy("loaded_at").agg(*aggregates)


def _filter_by_deliveries(deliveries: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of the given deliveries. The ``loaded_at`` range filter lets Parquet skip older files."""
    min_loaded_at, max_loaded_at = deliveries.selectExpr(
        "min(loaded_at)", "max(loaded_at)"
    ).first()
    if min_loaded_at is None:
        return df.limit(0)
    in_range = df.where(
        f"loaded_at >= TIMESTAMP_NTZ '{min_loaded_at}' AND loaded_at <= TIMESTAMP_NTZ '{max_loaded_at}'"
    )
    return join_dimension(
        in_range, deliveries.select("loaded_at"), "loaded_at", "semi"
    ).selectExpr(*df.columns)


def _subtract_logged_rows(staged: DataFrame, logged: DataFrame) -> DataFrame:
    logged_counts = logged.groupBy("loaded_at", "row_hash").agg(expr("count(*) AS had"))
    staged_counts = (
        with_row_hash(staged)
        .groupBy(*staged.columns, "row_hash")
        .agg(expr("count(*) AS copies"))
    )
    excess = (
        staged_counts.join(logged_counts, ["loaded_at", "row_hash"], "left")
        .fillna(0, "had")
        .where("copies > had")
    )
    return excess.selectExpr(
        "*", "explode(sequence(had + 1, copies)) AS copy"
    ).selectExpr(*staged.columns)
