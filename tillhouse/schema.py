"""The star schema: five dimensions and three facts, with their keys and constraints."""

from dataclasses import dataclass

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
SCORE = "decimal(5,2)"

# Allowed values for categorical columns, and the channels seeded into every new warehouse.
INCOME_BANDS = ("Low", "Medium", "High", "Unknown")
MEMBERSHIPS = ("Standard", "Premium")
ARMS = ("control", "treatment")
STANDARD_CHANNELS = ("online", "store", "mobile")

# Customer attributes used to segment and filter reports.
SEGMENT_ATTRIBUTES = ("region", "membership_status", "income_band")

_NOW = "convert_timezone('UTC', localtimestamp())"


@dataclass(frozen=True)
class ColumnSpec:
    """A warehouse column definition. ``default`` is a Spark SQL expression; ``refers_to`` names a dimension."""

    name: str
    type: str
    nullable: bool = False
    width: int | None = None
    unique: bool = False
    refers_to: str | None = None
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] = ()
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The first column is the primary key."""

    name: str
    attributes: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        return self.attributes[0].name

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{attribute.name} {attribute.type}" for attribute in self.attributes
        )

    @property
    def foreign_keys(self) -> dict[str, "Table"]:
        """Map each foreign key column to the dimension it references."""
        return {
            column.name: WAREHOUSE_TABLES[column.refers_to]
            for column in self.attributes
            if column.refers_to
        }


DIM_CUSTOMER = Table(
    "dim_customer",
    (
        ColumnSpec("customer_id", "string", width=20),
        ColumnSpec("customer_name", "string", nullable=True, width=255),
        ColumnSpec("region", "string", width=50),
        ColumnSpec("income_band", "string", width=20, allowed=INCOME_BANDS),
        ColumnSpec("membership_status", "string", width=20, allowed=MEMBERSHIPS),
        ColumnSpec("first_seen_date", "date"),
        ColumnSpec("last_purchase_date", "date", nullable=True),
        ColumnSpec("is_churned", "boolean", default="false"),
        ColumnSpec("created_at", "timestamp_ntz", default=_NOW),
        ColumnSpec("updated_at", "timestamp_ntz", default=_NOW),
    ),
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        ColumnSpec("product_id", "string", width=50),
        ColumnSpec("category", "string", width=100),
        ColumnSpec("product_name", "string", width=255),
        ColumnSpec("created_at", "timestamp_ntz", default=_NOW),
    ),
)

DIM_DATE = Table(
    "dim_date",
    (
        ColumnSpec("date_key", "int"),
        ColumnSpec("full_date", "date", unique=True),
        ColumnSpec("year", "smallint"),
        ColumnSpec("quarter", "smallint", minimum=1, maximum=4),
        ColumnSpec("month", "smallint", minimum=1, maximum=12),
        ColumnSpec("month_name", "string", width=20),
        ColumnSpec("week", "smallint"),
        ColumnSpec("day", "smallint", minimum=1, maximum=31),
        ColumnSpec("day_name", "string", width=20),
        ColumnSpec("is_weekend", "boolean"),
    ),
)

DIM_CHANNEL = Table(
    "dim_channel",
    (
        ColumnSpec("channel_id", "bigint"),
        ColumnSpec("channel_name", "string", width=50, unique=True),
    ),
)

DIM_EXPERIMENT = Table(
    "dim_experiment",
    (
        ColumnSpec("experiment_id", "bigint"),
        ColumnSpec("experiment_name", "string", width=100, unique=True),
        ColumnSpec("description", "string", nullable=True),
    ),
)

FACT_SALES = Table(
    "fact_sales",
    (
        ColumnSpec("sale_id", "bigint"),
        ColumnSpec("customer_id", "string", width=20, refers_to="dim_customer"),
        ColumnSpec("product_id", "string", width=50, refers_to="dim_product"),
        ColumnSpec("date_key", "int", refers_to="dim_date"),
        ColumnSpec("channel_id", "bigint", refers_to="dim_channel"),
        ColumnSpec("quantity", "int", minimum=1),
        ColumnSpec("revenue", MONEY, minimum=0),
        ColumnSpec("cogs", MONEY, nullable=True),
        ColumnSpec("gross_profit", MONEY),
    ),
)

FACT_CHURN = Table(
    "fact_churn",
    (
        ColumnSpec("customer_id", "string", width=20, refers_to="dim_customer"),
        ColumnSpec("churn_flag", "boolean", default="false"),
        ColumnSpec("churn_date", "date", nullable=True),
        ColumnSpec("date_key", "int", nullable=True, refers_to="dim_date"),
        ColumnSpec("total_spend", MONEY, minimum=0),
        ColumnSpec("num_orders", "int", default="0"),
        ColumnSpec("engagement_score", SCORE, nullable=True),
        ColumnSpec("satisfaction_score", SCORE, nullable=True),
        ColumnSpec("annual_income_usd", MONEY, nullable=True),
        ColumnSpec("last_order_date", "date", nullable=True),
    ),
)

FACT_AB_TEST = Table(
    "fact_ab_test",
    (
        ColumnSpec("ab_test_id", "bigint"),
        ColumnSpec("user_id", "string", width=20, refers_to="dim_customer"),
        ColumnSpec(
            "experiment_id", "bigint", nullable=True, refers_to="dim_experiment"
        ),
        ColumnSpec("group_name", "string", width=20, allowed=ARMS),
        ColumnSpec("converted", "boolean", default="false"),
        ColumnSpec("date_key", "int", nullable=True, refers_to="dim_date"),
        ColumnSpec("revenue", MONEY, nullable=True, default="0"),
    ),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, DIM_CHANNEL, DIM_EXPERIMENT)
FACTS = (FACT_SALES, FACT_CHURN, FACT_AB_TEST)
WAREHOUSE_TABLES = {table.name: table for table in DIMENSIONS + FACTS}

# The column summed as the control total for each fact table.
AMOUNT_COLUMNS = {
    "fact_sales": "revenue",
    "fact_churn": "total_spend",
    "fact_ab_test": "revenue",
}
