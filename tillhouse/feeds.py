"""Schemas of the three input feeds: string columns, widths and validation rules."""

from dataclasses import dataclass

from tillhouse.schema import ARMS, INCOME_BANDS, MEMBERSHIPS, MONEY, SCORE


@dataclass(frozen=True)
class Field:
    """A raw string column of a feed.

    ``type`` is the data type it is cast to on load. ``sent_as`` is its name in source files, if different.
    """

    name: str
    width: int
    type: str = "string"
    required: bool = False
    minimum: int | None = None
    allowed: tuple[str, ...] = ()
    in_calendar: bool = False
    sent_as: str | None = None


@dataclass(frozen=True)
class Feed:
    """The schema of an input feed. Fields follow the column order of the source files."""

    name: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"stg_{self.name}"

    @property
    def quarantine(self) -> str:
        return f"quarantine_{self.name}"

    @property
    def refusals(self) -> str:
        return f"refused_{self.name}_files"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_ddl(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def ddl(self) -> str:
        return f"{self.text_ddl}, loaded_at timestamp_ntz"


SALES = Feed(
    "sales",
    (
        Field("order_id", 20),
        Field("customer_id", 20, required=True),
        Field("product_id", 20, required=True),
        Field("channel", 50, required=True),
        Field("order_date", 20, "date", required=True, in_calendar=True),
        Field("category", 50, required=True),
        Field("product_name", 100, required=True),
        Field("region", 50, required=True),
        Field("quantity", 20, "int", required=True, minimum=1),
        Field("unit_price", 20),
        Field("revenue", 20, MONEY, required=True, minimum=0),
        Field("cost", 20, MONEY),
        Field("gross_profit", 20, MONEY, required=True),
    ),
)

CHURN = Feed(
    "churn",
    (
        Field("customer_id", 20, required=True),
        Field("region", 50, required=True),
        Field("income_band", 20, required=True, allowed=INCOME_BANDS),
        Field("membership_status", 20, required=True, allowed=MEMBERSHIPS),
        Field("total_spend", 20, MONEY, required=True, minimum=0),
        Field("num_orders", 20, "int", required=True),
        Field("last_order_date", 20, "date"),
        Field("days_since_last_order", 20),
        Field("engagement_score", 20, SCORE),
        Field("churn_flag", 10, "boolean"),
        Field("churn_date", 20, "date", in_calendar=True),
    ),
)

AB_TEST = Feed(
    "ab_test",
    (
        Field("user_id", 20, required=True),
        Field("experiment_name", 100, required=True),
        Field("ab_group", 20, required=True, allowed=ARMS, sent_as="group"),
        Field("converted", 10, "boolean"),
        Field("conversion_date", 20, "date", in_calendar=True),
        Field("revenue", 20, MONEY),
        Field("page_views", 20),
        Field("time_on_site_secs", 20),
    ),
)

FEEDS = (SALES, CHURN, AB_TEST)
