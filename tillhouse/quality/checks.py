"""Declarative warehouse quality checks, and a function that evaluates any set of them together."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import CALENDAR_DAYS
from tillhouse.functions.numbers import to_money, total
from tillhouse.functions.text import is_in
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.schema import (
    ARMS,
    FACTS,
    INCOME_BANDS,
    STANDARD_CHANNELS,
    WAREHOUSE_TABLES,
    ColumnSpec,
    Table,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables


class ConstraintViolation(ValueError):
    """Raised when tables fail checks that must pass before publishing."""


@dataclass(frozen=True)
class RowCount:
    """The number of rows that meet a SQL condition."""

    condition: str


@dataclass(frozen=True)
class OrphanCount:
    """The number of rows whose foreign key is missing from ``dimension``. A fact has at most one key per dimension."""

    dimension: Table


@dataclass(frozen=True)
class Check:
    """A check on one table metric. It passes if the metric is 0 or, when ``at_least`` is set, meets that threshold.

    ``measure`` is a row or orphan count, any other SQL aggregate over the table, or a function that returns the
    offending keys with an ``issues`` count for each.
    """

    kind: str
    table: str
    column: str | None
    finding: str
    measure: RowCount | OrphanCount | str | Callable[[Tables], DataFrame]
    at_least: float | None = None

    @property
    def subject(self) -> str:
        return f"{self.table}.{self.column}" if self.column else self.table

    @property
    def name(self) -> str:
        return f"{self.table}: {self.finding}"


@dataclass(frozen=True)
class Rule:
    """A row-level business rule."""

    name: str
    table: str
    column: str
    finding: str
    broken_when: str


RULES = (
    Rule(
        "negative_revenue", "fact_sales", "revenue", "negative revenue", "revenue < 0"
    ),
    Rule(
        "nonpositive_quantity",
        "fact_sales",
        "quantity",
        "zero or negative quantity",
        "quantity <= 0",
    ),
    Rule(
        "churn_date_without_flag",
        "fact_churn",
        "churn_date",
        "churn_date set but churn_flag=false",
        "churn_date IS NOT NULL AND NOT churn_flag",
    ),
    Rule(
        "invalid_group",
        "fact_ab_test",
        "group_name",
        "invalid group_name value",
        f"NOT {is_in('group_name', ARMS)}",
    ),
    Rule(
        "invalid_income_band",
        "dim_customer",
        "income_band",
        "invalid income_band",
        f"NOT {is_in('income_band', INCOME_BANDS)}",
    ),
)


def find_missing_keys(fact_keys: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Return each non-null ``value`` in ``fact_keys`` missing from ``dimension_keys``, with its row count as ``issues``.

    Any other columns are part of the join key. Facts are aggregated first, so the anti join sees each key only once.
    """
    counts = (
        fact_keys.where("value IS NOT NULL")
        .groupBy(*fact_keys.columns)
        .agg(expr("count(*) AS issues"))
    )
    return counts.join(dimension_keys, fact_keys.columns, "anti")


def repeated_keys(table: str, column: str, tables: Tables) -> DataFrame:
    """Return each duplicated ``value``. Each counts as one issue, regardless of how often it occurs."""
    counts = (
        tables[table]
        .groupBy(expr(f"{column} AS value"))
        .agg(expr(f"count({column}) AS copies"))
    )
    return counts.where("copies > 1").selectExpr("value", "1L AS issues")


def orphan_check(table: str, column: str) -> Check:
    return Check(
        "orphans",
        table,
        column,
        f"orphan {column}",
        OrphanCount(WAREHOUSE_TABLES[table].foreign_keys[column]),
    )


def duplicate_check(table: str, column: str) -> Check:
    return Check(
        "duplicates",
        table,
        column,
        f"duplicate {column}",
        partial(repeated_keys, table, column),
    )


def null_check(table: str, column: str) -> Check:
    return Check(
        "nulls", table, column, f"NULL {column}", RowCount(f"{column} IS NULL")
    )


def _count_observed_states(*conditions: str) -> str:
    return " + ".join(f"int(count_if({condition}) > 0)" for condition in conditions)


_MIN_ROW_COUNTS = {"dim_date": CALENDAR_DAYS, "dim_channel": len(STANDARD_CHANNELS)}

# Standard checks used by the reports and the acceptance suite.
ROW_CHECKS = [
    Check(
        "rows", name, None, "row count", RowCount("true"), _MIN_ROW_COUNTS.get(name, 1)
    )
    for name in WAREHOUSE_TABLES
]
ORPHAN_CHECKS = [
    orphan_check("fact_sales", "customer_id"),
    orphan_check("fact_sales", "product_id"),
    orphan_check("fact_sales", "date_key"),
    orphan_check("fact_churn", "customer_id"),
    orphan_check("fact_churn", "date_key"),
    orphan_check("fact_ab_test", "user_id"),
    orphan_check("fact_ab_test", "experiment_id"),
]
NULL_CHECKS = [
    null_check("dim_customer", "region"),
    null_check("dim_customer", "income_band"),
    null_check("dim_product", "category"),
    null_check("fact_sales", "revenue"),
    null_check("fact_sales", "quantity"),
    null_check("fact_churn", "total_spend"),
    null_check("fact_ab_test", "experiment_id"),
]
DUPLICATE_CHECKS = [
    duplicate_check("dim_customer", "customer_id"),
    duplicate_check("dim_product", "product_id"),
]
RULE_CHECKS = [
    Check("rule", rule.table, rule.column, rule.finding, RowCount(rule.broken_when))
    for rule in RULES
]
SANITY_CHECKS = [
    Check(
        "sanity",
        "fact_sales",
        "revenue",
        "total revenue is positive",
        "sum(revenue)",
        at_least=0.01,
    ),
    Check(
        "sanity",
        "fact_ab_test",
        "group_name",
        "both arms occur",
        _count_observed_states(*(f"group_name = '{arm}'" for arm in ARMS)),
        at_least=2,
    ),
    Check(
        "sanity",
        "fact_churn",
        "churn_flag",
        "both churn states occur",
        _count_observed_states("churn_flag", "NOT churn_flag"),
        at_least=2,
    ),
]

FOREIGN_KEYS = [(fact.name, column) for fact in FACTS for column in fact.foreign_keys]


def integrity_checks(table: Table) -> list[Check]:
    """Build the primary key, not-null and foreign key checks for a table."""
    return [
        duplicate_check(table.name, table.key),
        *(
            null_check(table.name, column.name)
            for column in table.attributes
            if not column.nullable
        ),
        *(orphan_check(table.name, column) for column in table.foreign_keys),
    ]


def constraint_checks(table: Table) -> list[Check]:
    """Build checks for all schema constraints: integrity, uniqueness, maximum length and allowed values."""
    checks = integrity_checks(table)
    for column in table.attributes:
        name = column.name
        if column.unique:
            checks.append(duplicate_check(table.name, name))
        if column.width:
            too_long = RowCount(f"length({name}) > {column.width}")
            checks.append(
                Check("length", table.name, name, f"{name} too long", too_long)
            )
        if allowed_expr := _allowed_values_expr(column):
            checks.append(
                Check(
                    "range",
                    table.name,
                    name,
                    f"{name} not permitted",
                    RowCount(f"NOT ({allowed_expr})"),
                )
            )
    return checks


def with_violations(
    df: DataFrame,
    table: Table,
    dimensions: Tables,
    skip_foreign_keys: Collection[str] = (),
) -> DataFrame:
    """Add a ``reasons`` column listing the :func:`constraint_checks` and business rules each row violates.

    It is empty for valid rows. Foreign keys are looked up in ``dimensions``, except those in ``skip_foreign_keys``.
    """
    flagged, violations, rules = (
        df,
        {},
        [rule for rule in RULES if rule.table == table.name],
    )

    def add_match_flag(column: str, values: DataFrame, flag_col: str) -> DataFrame:
        return join_dimension(
            flagged,
            values.toDF(column).selectExpr("*", f"true AS {flag_col}"),
            column,
            "left",
        )

    for column in table.attributes:
        name = column.name
        if not column.nullable:
            violations[f"NULL {name}"] = f"{name} IS NULL"
        if column.width:
            violations[f"{name} too long"] = f"length({name}) > {column.width}"
        if allowed_expr := _allowed_values_expr(column):
            violations[f"{name} not permitted"] = f"NOT ({allowed_expr})"
        else:
            violations |= {
                rule.finding: rule.broken_when for rule in rules if rule.column == name
            }
        if column.unique or name == table.key:
            duplicates = materialize(
                df.groupBy(name).count().where("count > 1").select(name)
            )
            flagged = add_match_flag(name, duplicates, f"repeated_{name}")
            violations[f"duplicate {name}"] = f"repeated_{name}"
        if column.refers_to and name not in skip_foreign_keys:
            flagged = add_match_flag(
                name,
                dimensions[column.refers_to].select(
                    WAREHOUSE_TABLES[column.refers_to].key
                ),
                f"known_{name}",
            )
            violations[f"orphan {name}"] = (
                f"{name} IS NOT NULL AND known_{name} IS NULL"
            )
    reasons = ", ".join(
        f"IF({condition}, '{finding}', NULL)"
        for finding, condition in violations.items()
    )
    return flagged.selectExpr(*df.columns, f"concat_ws('; ', {reasons}) AS reasons")


def _allowed_values_expr(column: ColumnSpec) -> str:
    bounds = {">=": column.minimum, "<=": column.maximum}
    conditions = [
        f"{column.name} {operator} {bound}"
        for operator, bound in bounds.items()
        if bound is not None
    ]
    return (
        is_in(column.name, column.allowed)
        if column.allowed
        else " AND ".join(conditions)
    )


def evaluate_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, in input order, with kind, subject, check_name, observed and passed.

    A fact table's orphan and row counts are computed in a single scan. A table's other aggregates also share
    a scan. All checks are evaluated even if some fail.
    """
    orphan_checks = [
        check for check in checks if isinstance(check.measure, OrphanCount)
    ]
    checks_by_fact = {check.table: {} for check in orphan_checks}
    aggregates = defaultdict(list)
    metrics = []
    for position, check in enumerate(checks):
        measure = check.measure
        if callable(measure):
            metrics.append(
                measure(tables).selectExpr(
                    f"{position} AS position", f"{to_money('issues')} AS figure"
                )
            )
        elif check.table in checks_by_fact and isinstance(
            measure, RowCount | OrphanCount
        ):
            checks_by_fact[check.table][position] = check
        else:
            metric_expr = (
                f"count_if({measure.condition})"
                if isinstance(measure, RowCount)
                else measure
            )
            aggregates[check.table].append(
                f"({position} AS position, {to_money(metric_expr)} AS figure)"
            )
    # Join every fact table to the same dimensions so Spark reads and shuffles their keys only once.
    dimensions = list(dict.fromkeys(check.measure.dimension for check in orphan_checks))
    metrics += [
        _count_in_single_scan(tables, fact, fact_checks, dimensions)
        for fact, fact_checks in checks_by_fact.items()
    ]
    for table, measures in aggregates.items():
        aggregated = tables[table].selectExpr(
            f"array({', '.join(measures)}) AS figures"
        )
        metrics.append(aggregated.selectExpr("inline(figures)"))
    zeros = tables.spark.sql(
        f"SELECT explode(sequence(0, {len(checks) - 1})) AS position, {to_money('0')} AS figure"
    )

    observed = (
        union_all([*metrics, zeros])
        .groupBy("position")
        .agg(expr(f"{total('figure')} AS observed"))
    )
    labels = ", ".join(
        f"""('{check.kind}' AS kind, '{check.subject}' AS subject, '{check.name}' AS check_name,
             double({'NULL' if check.at_least is None else check.at_least}) AS at_least)"""
        for check in checks
    )
    labelled = observed.selectExpr(
        "*", f"inline(array(array({labels})[position]))"
    ).orderBy("position")
    return labelled.selectExpr(
        "kind",
        "subject",
        "check_name",
        "observed",
        "coalesce(observed >= at_least, observed = 0) AS passed",
    )


def _count_in_single_scan(
    tables: Tables, fact: str, checks: Mapping[int, Check], dimensions: Sequence[Table]
) -> DataFrame:
    """Scan ``fact`` once and return partial counts that sum to the total for the check at each ``position``.

    Each row is exploded into one value per ``slot``: its foreign key to each dimension, then a sentinel for each
    condition it meets. Sentinels never match a dimension, so the anti join retains them along with the orphan keys.
    """
    slots = [("NULL", "NULL")] * len(dimensions)
    for position, check in checks.items():
        if isinstance(check.measure, OrphanCount):
            slots[dimensions.index(check.measure.dimension)] = (
                str(position),
                f"string({check.column})",
            )
        else:
            slots.append((str(position), f"IF({check.measure.condition}, '', NULL)"))
    positions, values = map(", ".join, zip(*slots))
    fact_keys = tables[fact].selectExpr(f"posexplode(array({values})) AS (slot, value)")
    dimension_keys = union_all(
        tables[dimension.name].selectExpr(
            f"{slot} AS slot", f"string({dimension.key}) AS value"
        )
        for slot, dimension in enumerate(dimensions)
    )
    return find_missing_keys(fact_keys, dimension_keys).selectExpr(
        f"array({positions})[slot] AS position", f"{to_money('issues')} AS figure"
    )


def enforce_checks(tables: Tables, checks: Iterable[Check]) -> None:
    """Raise :class:`ConstraintViolation` if any check fails, listing all failures."""
    failed = evaluate_checks(tables, list(checks)).where("NOT passed").collect()
    if failed:
        raise ConstraintViolation(
            "; ".join(f"{row.check_name} ({row.observed:.0f})" for row in failed)
        )
