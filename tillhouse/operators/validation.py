"""Parse and validate staged rows, and report why invalid rows were rejected.

A row is valid if all required values are present and every non-missing checked value has the expected
type and range. Field lengths don't affect validity; they are checked when a file is staged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.feeds import Feed, Field
from tillhouse.functions.dates import in_calendar
from tillhouse.functions.text import is_missing, is_in, parse
from tillhouse.sources.scratch import materialize

VIOLATION_KINDS = ("length", "not_null", "type", "check", "foreign_key")


@dataclass(frozen=True)
class ScreenedBatch:
    """A batch split into valid and invalid rows; see :func:`get_valid_rows` and :func:`get_invalid_rows`."""

    valid: DataFrame
    invalid: DataFrame

    def where(self, condition: str) -> "ScreenedBatch":
        return ScreenedBatch(self.valid.where(condition), self.invalid.where(condition))


def cast_feed_columns(staged: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's string columns to their declared types. Other columns are unchanged."""
    return _with_parsed_columns(staged, feed).selectExpr(*_typed_columns(staged, feed))


def with_validity(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return all rows with typed columns and a ``valid`` flag."""
    return _with_parsed_columns(staged, feed).selectExpr(
        *_typed_columns(staged, feed), f"{_is_valid(feed)} AS valid"
    )


def get_valid_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows with typed columns, including duplicates."""
    return _filter_without_pushdown(
        _with_parsed_columns(staged, feed), _is_valid(feed)
    ).selectExpr(*_typed_columns(staged, feed))


def get_valid_raw_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows with their raw staged values."""
    return _filter_without_pushdown(
        _with_parsed_columns(staged, feed), _is_valid(feed)
    ).selectExpr(*staged.columns)


def get_invalid_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid rows with their raw values, a ``reason`` and all ``failed_columns`` in feed order."""
    invalid = _filter_without_pushdown(
        _with_parsed_columns(staged, feed), f"NOT {_is_valid(feed)}"
    )
    return to_quarantine_rows(
        invalid, staged.columns, "'invalid'", _failed_columns(feed)
    )


def screen(
    staged: DataFrame, feed: Feed, partition_by: str | None = None
) -> ScreenedBatch:
    """Split a batch into valid and invalid rows, materialized so that jobs can reuse it without reparsing."""
    parsed = parse_and_materialize(staged, feed, partition_by=partition_by)
    return ScreenedBatch(
        valid=parsed.where("failed_columns = ''").selectExpr(*staged.columns),
        invalid=to_quarantine_rows(
            parsed.where("failed_columns > ''"),
            raw_column_exprs(staged, feed),
            "'invalid'",
            "failed_columns",
        ),
    )


def parse_and_materialize(
    staged: DataFrame,
    feed: Feed,
    keep_text: str = "false",
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize typed rows with ``failed_columns``. Rows that are invalid or match ``keep_text`` also keep raw values."""
    parsed = _with_parsed_columns(staged, feed).selectExpr(
        *_typed_columns(staged, feed),
        f"{_failed_columns(feed)} AS failed_columns",
        f"IF({_is_valid(feed)} AND NOT ({keep_text}), NULL, struct({', '.join(feed.columns)})) AS as_staged",
    )
    return materialize(parsed, partition_by)


def raw_column_exprs(staged: DataFrame, feed: Feed) -> list[str]:
    """Return expressions that select the raw values retained by :func:`parse_and_materialize`."""
    return [
        f"as_staged.{column}" if column in feed.columns else column
        for column in staged.columns
    ]


def to_quarantine_rows(
    df: DataFrame, columns: Sequence[str], reason: str, failed_columns: str = "NULL"
) -> DataFrame:
    """Project rows to the quarantine schema. ``reason`` and ``failed_columns`` are SQL expressions."""
    return df.selectExpr(
        *columns, f"{reason} AS reason", f"string({failed_columns}) AS failed_columns"
    )


def flag_violations(staged: DataFrame, feed: Feed) -> DataFrame:
    """Flag each row's constraint violations, with one boolean column per kind in ``VIOLATION_KINDS``."""
    violations = {kind: ["false"] for kind in VIOLATION_KINDS}
    for field in feed.fields:
        violations["length"].append(f"length({field.name}) > {field.width}")
        if field.required:
            violations["not_null"].append(is_missing(field.name))
        if _needs_type_check(field):
            violations["type"].append(
                f"NOT {is_missing(field.name)} AND {_typed_column_name(field)} IS NULL"
            )
        for kind, condition in _value_constraints(field).items():
            violations[kind].append(f"NOT {condition}")
    flags = (
        f"coalesce({' OR '.join(conditions)}, false) AS {kind}"
        for kind, conditions in violations.items()
    )
    return _with_parsed_columns(staged, feed).selectExpr(*flags)


def _typed_column_name(field: Field) -> str:
    return f"typed_{field.name}"


def _with_parsed_columns(staged: DataFrame, feed: Feed) -> DataFrame:
    return staged.selectExpr(
        "*",
        *(
            f"{parse(field.name, field.type)} AS {_typed_column_name(field)}"
            for field in feed.fields
        ),
    )


def _typed_columns(staged: DataFrame, feed: Feed) -> list[str]:
    typed_exprs = {
        field.name: f"{_typed_column_name(field)} AS {field.name}"
        for field in feed.fields
    }
    return [typed_exprs.get(column, column) for column in staged.columns]


def _filter_without_pushdown(parsed: DataFrame, condition: str) -> DataFrame:
    """Filter rows using ``explode`` to prevent predicate pushdown.

    The optimizer would push a plain ``where`` below the parsing projection, so every value would be parsed twice.
    """
    return parsed.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS kept"
    )


def _needs_type_check(field: Field) -> bool:
    return field.type not in ("string", "boolean")


def _value_constraints(field: Field) -> dict[str, str]:
    """Return SQL predicates on a field's typed value, keyed by constraint kind. They are null for null values."""
    constraints = {}
    if field.minimum is not None:
        constraints["check"] = f"({_typed_column_name(field)} >= {field.minimum})"
    elif field.allowed:
        constraints["check"] = is_in(_typed_column_name(field), field.allowed)
    if field.in_calendar:
        constraints["foreign_key"] = in_calendar(_typed_column_name(field))
    return constraints


def _validation_exprs(feed: Feed) -> dict[str, str]:
    """Map each checked column to a SQL predicate that is true if the value is valid and false otherwise."""
    predicates = {}
    for field in feed.fields:
        if field.required or field.allowed or _needs_type_check(field):
            value_check = " AND ".join(
                [
                    f"{_typed_column_name(field)} IS NOT NULL",
                    *_value_constraints(field).values(),
                ]
            )
            predicates[field.name] = (
                f"({value_check})"
                if field.required
                else f"({is_missing(field.name)} OR {value_check})"
            )
    return predicates


def _is_valid(feed: Feed) -> str:
    return f"({' AND '.join(_validation_exprs(feed).values())})"


def _failed_columns(feed: Feed) -> str:
    name_exprs = ", ".join(
        f"IF({predicate}, NULL, '{column}')"
        for column, predicate in _validation_exprs(feed).items()
    )
    return f"concat_ws(',', {name_exprs})"
