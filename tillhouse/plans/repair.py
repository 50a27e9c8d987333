"""Build a repaired copy of a warehouse that violates its constraints, and reconcile the row counts."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.numbers import total
from tillhouse.functions.text import is_in
from tillhouse.operators.dimensions import buyers, build_placeholder_customers
from tillhouse.operators.frames import conform_to_schema, join_calendar, union_all
from tillhouse.quality.checks import constraint_checks, enforce_checks, with_violations
from tillhouse.schema import (
    AMOUNT_COLUMNS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIMENSIONS,
    FACT_AB_TEST,
    FACT_CHURN,
    FACT_SALES,
    INCOME_BANDS,
    MEMBERSHIPS,
    MONEY_TOTAL,
    WAREHOUSE_TABLES,
    Table,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, open_tables

# Maps each correctable customer attribute to its allowed values and the fallback for invalid ones.
_FALLBACKS = {
    "income_band": (INCOME_BANDS, "Unknown"),
    "membership_status": (MEMBERSHIPS, "Standard"),
}
_CORRECTIONS = "corrected_dim_customer"
_STORED_TABLES = [table for table in WAREHOUSE_TABLES.values() if table is not DIM_DATE]


def repair_warehouse(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish a copy that satisfies all constraints: correct customers, add missing buyers and quarantine invalid rows.

    ``quarantine_<table>`` holds the complete invalid rows with their ``reasons``, and ``corrected_dim_customer`` holds
    the original values of corrected customers. IDs are preserved and the repair is idempotent. Returns a
    reconciliation of row counts and amounts per table, computed from the written tables.
    """
    source_tables = open_tables(spark, source)
    store = TableStore(spark, target)
    inputs = {
        table: _cast_to_schema(source_tables[table.name], table)
        for table in _STORED_TABLES
    }
    store.start_over()

    is_invalid = {
        name: f"NOT {is_in(name, allowed)}" for name, (allowed, _) in _FALLBACKS.items()
    }
    corrections = (
        inputs[DIM_CUSTOMER]
        .where(" OR ".join(is_invalid.values()))
        .select("customer_id", *_FALLBACKS)
    )
    fallback_exprs = {
        name: f"IF({is_invalid[name]}, '{value}', {name}) AS {name}"
        for name, (_, value) in _FALLBACKS.items()
    }
    inputs[DIM_CUSTOMER] = inputs[DIM_CUSTOMER].selectExpr(
        *(fallback_exprs.get(name, name) for name in DIM_CUSTOMER.columns)
    )

    def validate_and_write(
        table: Table, skip_foreign_keys: Collection[str] = ()
    ) -> None:
        validated = materialize(
            with_violations(
                inputs[table], table, open_tables(spark, store), skip_foreign_keys
            )
        )
        valid = validated.where("reasons = ''").drop("reasons")
        invalid = validated.where("reasons > ''")
        store.replace_all({table.name: valid, f"quarantine_{table.name}": invalid})

    run_concurrently(
        spark,
        [
            partial(validate_and_write, table)
            for table in DIMENSIONS
            if table is not DIM_DATE
        ],
    )
    customers = store.read("dim_customer")
    validate_and_write(FACT_SALES, skip_foreign_keys=["customer_id"])
    sales = join_calendar(store.read("fact_sales")).selectExpr(
        "customer_id", "full_date AS order_date", "'Unknown' AS region"
    )
    inserted = store.append(
        "dim_customer", build_placeholder_customers(buyers(sales), customers)
    )
    write_corrections = partial(
        store.replace, _CORRECTIONS, corrections.join(customers, "customer_id", "semi")
    )
    run_concurrently(
        spark,
        [
            partial(validate_and_write, FACT_CHURN),
            partial(validate_and_write, FACT_AB_TEST),
            write_corrections,
        ],
    )

    enforce_checks(
        open_tables(spark, store),
        [check for table in _STORED_TABLES for check in constraint_checks(table)],
    )
    store.publish()
    return union_all(
        _summarize_repairs(store, table, inserted) for table in _STORED_TABLES
    )


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return conform_to_schema(
        df, table, keep=[name for name in df.columns if name not in table.columns]
    )


def _summarize_repairs(
    store: TableStore, table: Table, inserted: DataFrame
) -> DataFrame:
    outcomes = {
        "kept": store.read(table.name),
        "quarantined": store.read(f"quarantine_{table.name}"),
    }
    if table is DIM_CUSTOMER:
        outcomes |= {"inserted": inserted, "corrected": store.read(_CORRECTIONS)}
    amount_col = AMOUNT_COLUMNS.get(table.name)
    tagged = union_all(
        df.selectExpr(f"'{outcome}' AS fate", f"{amount_col or 0} AS amount")
        for outcome, df in outcomes.items()
    )

    def sum_amount_expr(outcome: str) -> str:
        return (
            total(f"IF(fate = '{outcome}', amount, NULL)")
            if amount_col
            else f"CAST(NULL AS {MONEY_TOTAL})"
        )

    return tagged.selectExpr(
        f"'{table.name}' AS table_name",
        "count_if(fate IN ('kept', 'quarantined')) - count_if(fate = 'inserted') AS rows_before",
        *(
            f"count_if(fate = '{outcome}') AS {outcome}"
            for outcome in ("corrected", "inserted", "quarantined")
        ),
        "count_if(fate = 'kept') AS rows_after",
        f"{sum_amount_expr('kept')} AS amount_after",
        f"{sum_amount_expr('quarantined')} AS amount_quarantined",
    )
