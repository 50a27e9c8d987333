"""SQL expression builders for strict parsing of staged text. Malformed values become null instead of raising."""

from collections.abc import Iterable

# Accepted formats. Spark's casts are much more lenient and allow values such as '1e3', '2025-1' or a trailing tab.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_AMOUNT_PATTERN = "[+-]?[0-9]+(?:[.][0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "decimal": _AMOUNT_PATTERN,
    "date": _DATE_PATTERN,
}


def parse(text: str, data_type: str) -> str:
    """Parse ``text`` as a string, boolean, int, date or decimal.

    Empty strings become null. Numbers and dates may have leading or trailing spaces, and amounts are rounded
    half away from zero. Booleans are true for exactly '1' and false for anything else, including null.
    """
    if data_type == "string":
        return f"IF({text} = '', NULL, {text})"
    if data_type == "boolean":
        return f"({text} <=> '1')"
    pattern = _PATTERNS_BY_TYPE[data_type.partition("(")[0]]
    return (
        rf"IF({text} RLIKE r'\A *{pattern} *\z', try_cast({text} AS {data_type}), NULL)"
    )


def is_missing(text: str) -> str:
    """Check whether ``text`` is null or empty; both indicate a missing value."""
    return f"({text} IS NULL OR {text} = '')"


def strip_bom(text: str) -> str:
    """Remove a leading byte order mark (BOM) from ``text``."""
    return rf"IF(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format constants as comma-separated SQL string literals. Values must not contain quotes."""
    return ", ".join(f"'{value}'" for value in values)


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Check whether ``value`` is one of the given constants."""
    return f"({value} IN ({to_sql_literals(allowed_values)}))"


def hash_columns(columns: Iterable[str]) -> str:
    """Hash string columns with SHA-256, treating null as empty. Length prefixes keep boundaries unambiguous."""
    parts = ", ".join(
        f"string(length(coalesce({column}, ''))), coalesce({column}, '')"
        for column in columns
    )
    return f"unhex(sha2(concat_ws(':', {parts}), 256))"
