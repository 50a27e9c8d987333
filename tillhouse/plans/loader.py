"""Load steps shared by all warehouse load jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import AB_TEST, CHURN, SALES
from tillhouse.operators import dimensions, facts
from tillhouse.operators.deliveries import inherit_delivery_log
from tillhouse.operators.identity import get_max_id
from tillhouse.operators.profiles import get_rejected_churn_rows
from tillhouse.schema import (
    DIM_CHANNEL,
    DIM_DATE,
    DIM_EXPERIMENT,
    FACT_AB_TEST,
    FACT_SALES,
    Table,
)
from tillhouse.sources.literals import calendar, standard_channels
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import Tables

# Store property indicating that the dimensions include the customers and products of every logged sale.
DIMENSIONS_COMPLETE = "dimensions_complete"


class WarehouseLoader:
    """Writes dimension, fact and quarantine tables to a store. The caller decides when to publish.

    ``sales`` and ``exposures`` must be validated, typed rows. Each step returns the rows it wrote, and steps
    that write to different tables can run concurrently.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def start_from(self, source_tables: Tables, tables: Iterable[Table]) -> None:
        """Initialize any of the given ``tables`` that don't exist in the store yet.

        A table stored in ``source_tables`` is shallow-cloned along with its delivery log: the store references
        the existing files and adds its own, so historical data is never rewritten or modified. A table missing
        from ``source_tables`` is seeded or created empty, as in a new warehouse.
        """
        store = self.store
        seeds = {DIM_DATE: calendar, DIM_CHANNEL: standard_channels}
        for table in tables:
            if table.name in store:
                continue
            if table.name in source_tables:
                source_tables.copy_into(store, table.name)
                inherit_delivery_log(
                    store, table.name, source_tables, made_from=table.name
                )
            elif table in seeds:
                store.replace(table.name, seeds[table](store.spark))
            else:
                store.link(table.name, [], table.ddl)

    def add_placeholder_customers(
        self, sales: DataFrame, *other_customers: DataFrame
    ) -> DataFrame:
        """Insert placeholders for customers in ``sales`` that are not in the dimension or ``other_customers``."""
        known_customers = [self.store.read("dim_customer"), *other_customers]
        return self.store.append(
            "dim_customer",
            dimensions.build_placeholder_customers(
                dimensions.buyers(sales), *known_customers
            ),
        )

    def add_products(self, sales: DataFrame) -> DataFrame:
        """Insert new products found in ``sales``."""
        return self.store.append(
            "dim_product",
            dimensions.build_new_products(self.store.read("dim_product"), sales),
        )

    def add_channels(self, sales: DataFrame) -> DataFrame:
        """Insert new channels found in ``sales``, assigning surrogate keys."""
        return self._add_members(
            DIM_CHANNEL, sales.selectExpr("channel AS channel_name")
        )

    def add_experiments(self, exposures: DataFrame) -> DataFrame:
        """Insert new experiments found in ``exposures``, assigning surrogate keys."""
        return self._add_members(
            DIM_EXPERIMENT, exposures.selectExpr("experiment_name")
        )

    def append_sales(self, sales: DataFrame) -> DataFrame:
        """Append one fact row per sale. The channels must already exist in the dimension."""
        fact_rows = facts.build_sales_facts(
            sales, self.store.read("dim_channel"), self._last_id(FACT_SALES)
        )
        return self.store.append_by_month("fact_sales", fact_rows)

    def load_exposures(self, staged: DataFrame) -> DataFrame:
        """Insert new experiments, append one fact row per valid exposure of a known customer, and quarantine the rest."""
        store = self.store
        exposures = facts.validate_exposures(staged, store.read("dim_customer"))

        def load_valid_rows() -> DataFrame:
            self.add_experiments(exposures.valid)
            fact_rows = facts.build_exposure_facts(
                exposures.valid,
                store.read("dim_experiment"),
                self._last_id(FACT_AB_TEST),
            )
            return store.append("fact_ab_test", fact_rows)

        return run_concurrently(
            store.spark,
            [
                load_valid_rows,
                lambda: store.append(AB_TEST.quarantine, exposures.invalid),
            ],
        )[0]

    def quarantine_sales(self, invalid: DataFrame) -> DataFrame:
        """Quarantine the sales that failed validation."""
        return self.store.append(SALES.quarantine, invalid)

    def quarantine_churn(
        self, staged: DataFrame, versions: DataFrame, customers: DataFrame | None
    ) -> DataFrame:
        """Quarantine the staged churn rows that were not loaded as a customer profile."""
        return self.store.append(
            CHURN.quarantine, get_rejected_churn_rows(staged, versions, customers)
        )

    def _add_members(self, table: Table, names: DataFrame) -> DataFrame:
        return self.store.append(
            table.name,
            dimensions.build_new_members(self.store.read(table.name), table, names),
        )

    def _last_id(self, table: Table) -> int | None:
        """Return the maximum id. Ids increase across loads, so a full scan is needed only if the last load was empty."""
        max_id = get_max_id(self.store.read_newest(table.name), table.key)
        return (
            get_max_id(self.store.read(table.name), table.key)
            if max_id is None
            else max_id
        )
