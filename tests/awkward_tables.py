"""Small tables of deliberate edge cases. All data, including the corrupt text, is synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

from tests import builders as make
from tests.csv_model import csv_text
from tillhouse.feeds import AB_TEST, CHURN, SALES

CUSTOMER_IDS = [
    "C1",
    "c1",
    "C1 ",
    "Ç😀",
    "O'Hara",
    "walk-in",
    *(f"K{i}" for i in range(24)),
]
PRODUCT_IDS = ["P1", "p1", "P|2", "😀", "\uffff", *(f"S{i}" for i in range(18))]
EXPERIMENTS = ["banner", "Banner", "😀", "\uffff", "flat", "single", "stray", "unused"]
REGIONS = [
    "Harrowmere",
    "harrowmere",
    "Upper Tarn",
    "Île",
    "I\u0302le",
    " ",
    'a,"b"\nc\\',
]
DATE_KEYS = [
    20200101,
    20231231,
    20240101,
    20240131,
    20240201,
    20240229,
    20240630,
    20240701,
    20241231,
    20250101,
]
INVALID_DATE_KEYS = [
    0,
    -20240101,
    20230230,
    20240431,
    20241301,
    20240100,
    20191231,
    20310101,
    2147483647,
]
TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 1),
    datetime(2025, 2, 1, 0, 0, 0, 1),
]

AMOUNTS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0.004",
        "-0.005",
        "+1.005",
        " 2.50 ",
        "1.",
        ".5",
        "1e3",
        "1,204.50",
        "$3",
        "NaN",
        "٣",
    ),
    *(
        "2.50\n",
        "\t2.50",
        "9999999999.994",
        "9999999999.995",
        "999.995",
        "-7",
        "0" * 40 + "1",
        "1.004" + "9" * 40,
    ),
]
INTEGERS = [
    None,
    "",
    "0",
    "-1",
    "+2",
    " 3 ",
    "1.0",
    "two",
    "2147483647",
    "2147483648",
    "007",
    "1\n",
    "٣",
]
DATES = [
    *(
        None,
        "",
        " ",
        " 2025-01-02 ",
        "2024-02-29",
        "2025-02-29",
        "2025-1-2",
        "2019-12-31",
        "2020-01-01",
    ),
    *(
        "2030-12-31",
        "2031-01-01",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-01-02T00",
        "2025",
    ),
]
FLAGS = [None, "", "1", "0", " 1", "true", "1.0", "1" * 11]
TEXTS = [None, "", " ", "x" * 101, "😀" * 20]


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    staging = _generate_staging_tables(rng)
    return (
        _generate_dimensions(rng)
        | _generate_facts(rng)
        | staging
        | {"landing_files": _generate_landing_files(rng, staging)}
    )


def _random_amount(rng: random.Random) -> Decimal:
    return Decimal(
        rng.choice(
            [
                "10.00",
                "10.00",
                "10.00",
                "0.01",
                "0.00",
                "-10.00",
                "33.35",
                "100.00",
                "500.00",
            ]
        )
    )


def _generate_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    return {
        "dim_channel": [
            {"channel_id": key, "channel_name": name}
            for key, name in [(1, "online"), (9, "Store"), (4, "")]
        ],
        "dim_experiment": [
            {
                "experiment_id": key,
                "experiment_name": name,
                "description": choice([None, "text"]),
            }
            for key, name in enumerate(EXPERIMENTS, start=1)
        ],
        "dim_product": [
            make.product(
                key,
                category=choice(["Pantry", "pantry", "Décor", ""]),
                product_name=choice(["Tea", key, key]),
            )
            for key in PRODUCT_IDS[:-1]
        ],
        "dim_customer": [
            make.customer(
                key,
                customer_name=choice([None, "Made Up"]),
                region=choice(REGIONS),
                income_band=choice(["Low", "Medium", "High", "Unknown", "low"]),
                membership_status=choice(["Standard", "Standard", "Premium", "Gold"]),
                first_seen_date=choice(
                    [
                        date(1, 1, 1),
                        date(2023, 12, 31),
                        date(2024, 2, 1),
                        date(2025, 3, 1),
                    ]
                ),
                last_purchase_date=choice([None, date(2030, 1, 1)]),
                is_churned=choice([True, False]),
            )
            for key in [*CUSTOMER_IDS[:-6], "", "idle"]
        ],
    }


def _generate_facts(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    date_keys = DATE_KEYS * 3 + INVALID_DATE_KEYS
    customer_ids = [*CUSTOMER_IDS[:-3], "", *["walk-in"] * 14]
    sales = [
        make.sale(
            sale_id,
            customer_id=choice(customer_ids),
            product_id=choice(PRODUCT_IDS + PRODUCT_IDS[:5] * 2),
            date_key=choice(date_keys),
            channel_id=choice([1, 1, 9, 4, 77]),
            quantity=choice([1, 2, 0, -1, 2147483647]),
            revenue=_random_amount(rng),
            cogs=choice([None, _random_amount(rng)]),
            gross_profit=_random_amount(rng),
        )
        for sale_id in range(-5, 400)
    ]
    sales += [make.sale(1000 + i, customer_id=f"twin{i}") for i in range(6)]
    sales += [
        make.sale(2**40 + i, customer_id="K1", revenue=Decimal("9999999999.99"))
        for i in range(2)
    ]
    churn = [
        make.churn_fact(
            customer_id,
            churn_flag=choice([True, False]),
            churn_date=choice(
                [
                    None,
                    date(2024, 1, 31),
                    date(2024, 2, 1),
                    date(2024, 12, 31),
                    date(2099, 1, 1),
                ]
            ),
            date_key=choice([None, *date_keys]),
            total_spend=_random_amount(rng),
            num_orders=choice([0, 1, -1, 2147483647]),
            engagement_score=choice(
                [None, *map(Decimal, ["25.00", "24.99", "75.00", "-999.99", "999.99"])]
            ),
            satisfaction_score=choice([None, None, Decimal("7.25")]),
            annual_income_usd=choice([None, Decimal("50000.00")]),
            last_order_date=choice([None, date(2024, 3, 1), date(9999, 12, 31)]),
        )
        for customer_id in CUSTOMER_IDS[1:-1]
    ]
    exposures = [
        {
            "user_id": choice(customer_ids),
            "experiment_id": choice([1, 1, 2, 3, 4, 99, None]),
            "group_name": choice(["control", "treatment"] * 4 + ["Control", ""]),
            "converted": choice([True, False]),
            "date_key": choice([None, *date_keys]),
            "revenue": choice([None, _random_amount(rng)]),
        }
        for _ in range(250)
    ]
    zero_variance = {"experiment_id": 5, "converted": True, "revenue": Decimal("0.10")}
    exposures += [
        zero_variance
        | {"user_id": f"K{i}", "group_name": ["control", "treatment"][i % 2]}
        for i in [*range(14)] * 3
    ]
    exposures += [
        {"experiment_id": 6, "user_id": arm, "group_name": arm}
        for arm in ("control", "treatment")
    ]
    exposures += [{"experiment_id": 7, "group_name": "holdout"}]
    return {
        "fact_sales": sales,
        "fact_churn": [
            *churn,
            make.churn_fact("twin0"),
            make.churn_fact("none", total_spend=Decimal(0), num_orders=0),
        ],
        "fact_ab_test": [
            make.exposure(ab_test_id, **row) for ab_test_id, row in enumerate(exposures)
        ],
    }


def _generate_staging_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    event_dates = [
        "2024-01-31",
        "2025-01-24",
        "2025-01-25",
        "2025-01-31",
        "2025-02-01",
        "2025-02-02",
    ]

    def generate_sale(**overrides) -> dict:
        return (
            make.staged_sale(
                order_id=choice([None, "", *(f"O{i}" for i in range(30))]),
                customer_id=choice(CUSTOMER_IDS[::2] + ["new buyer"]),
                product_id=choice(PRODUCT_IDS[:3] + ["N1", "N2"]),
                product_name=choice(["Tea", 'Tea, "green"\r\n\\']),
                channel=choice(["online", "online ", "Store", "kiosk"]),
                region=choice(REGIONS),
                order_date=choice(event_dates),
                loaded_at=choice(TIMESTAMPS),
            )
            | overrides
        )

    def generate_profile(**overrides) -> dict:
        return (
            make.staged_profile(
                customer_id=choice(CUSTOMER_IDS + [f"new{i}" for i in range(50)]),
                last_order_date=choice(["", None, "2024-12-01"]),
                churn_flag=choice("01"),
                loaded_at=choice(TIMESTAMPS),
            )
            | overrides
        )

    def generate_exposure(**overrides) -> dict:
        return (
            make.staged_exposure(
                user_id=choice(CUSTOMER_IDS + ["new buyer", "visitor"]),
                experiment_name=choice(["banner", "banner ", "fresh/1"]),
                ab_group=choice(["control", "treatment"]),
                converted=choice("01"),
                conversion_date=choice(["", *event_dates]),
                loaded_at=choice(TIMESTAMPS),
            )
            | overrides
        )

    edge_cases_by_type = {
        "int": INTEGERS,
        "date": DATES,
        "boolean": FLAGS,
        "string": TEXTS,
    }
    tables = {}
    for feed, generate_row in [
        (SALES, generate_sale),
        (CHURN, generate_profile),
        (AB_TEST, generate_exposure),
    ]:
        rows = [generate_row() for _ in range(40)]
        rows += [
            generate_row(**{field.name: value})
            for field in feed.fields
            for value in edge_cases_by_type.get(field.type, AMOUNTS)
        ]
        tables[feed.table] = [
            *rows,
            *rng.sample(rows, 25),
            generate_row(**dict.fromkeys(feed.columns)),
        ]
    tables[SALES.table] += [
        generate_sale(unit_price=price, quantity="2147483647") for price in AMOUNTS
    ]
    tables[CHURN.table] += [
        make.staged_profile(customer_id="twin0", last_order_date=""),
        *(
            make.staged_profile(customer_id="agrees", churn_date=missing)
            for missing in (None, "")
        ),
        *(
            make.staged_profile(customer_id="differs", total_spend=spend)
            for spend in ("1.0", "1.00")
        ),
    ]
    return tables


def _generate_landing_files(
    rng: random.Random, staging: dict[str, list[dict]]
) -> list[dict]:
    files = [("other.csv", "returns", "a,b\n1,2\n")]
    for feed in (SALES, CHURN, AB_TEST):
        records = [
            [row[column] for column in feed.columns] for row in staging[feed.table]
        ]
        texts = [
            csv_text(feed, records[start : start + 12], rng)
            for start in range(0, len(records), 12)
        ]
        texts += [texts[0], texts[0], "", "\ufeff\r\n", csv_text(feed, [], rng)]
        malformed_records = [records[1][:-1], [*records[1], ""], [" "]]
        texts += [
            csv_text(feed, [records[0], fields], rng) for fields in malformed_records
        ]
        name_templates = ["{}.csv", "_{}.csv", ".{} +%41é", "a/{}:[1]*.gz"]
        files += [
            (name_templates[i % 4].format(f"{feed.name}{i}"), feed.name, text)
            for i, text in enumerate(texts)
        ]
    return [
        {
            "file_name": name,
            "feed": feed,
            "arrived_at": rng.choice(TIMESTAMPS),
            "csv_text": text,
        }
        for name, feed, text in files
    ]
