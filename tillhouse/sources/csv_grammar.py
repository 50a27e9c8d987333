"""SQL expression builders for the CSV grammar shared by all readers.

* A record ends at an unquoted line feed or at the end of the file. A carriage return directly before that is
  part of the line terminator; any other is data.
* A quote opens a quoted field only at the start of a field. Inside, a doubled quote is an escaped quote, and a lone
  quote closes the field. Anywhere else, as in ``27" screen``, a quote is literal. Backslashes are always literal.
* An unterminated quote consumes the rest of the file. That record's field count is treated as invalid.
"""

from tillhouse.functions.text import strip_bom

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+'
_FILE_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'


def split_records(file_text: str) -> str:
    """Split a file's text into non-empty records, including the header, without line terminators."""
    record_pattern = rf"({_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+)\r?(?:\n|\z)"
    return f"array_remove(regexp_extract_all({strip_bom(file_text)}, r'{record_pattern}', 1), '')"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all(',' || {record}, r',({_RECORD_FIELD_PATTERN})', 1)"
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field. Empty fields become null."""
    pattern = f"""r'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'"""
    unquoted = f"""replace(regexp_extract({field}, {pattern}, 1), '""', '"') || regexp_extract({field}, {pattern}, 2)"""
    return f"""IF({field} IN ('', '""'), NULL, IF(startswith({field}, '"'), {unquoted}, {field}))"""


def ends_in_quotes(text: str) -> str:
    """Check whether ``text``, which must start at a record boundary, ends inside a quoted field."""
    return f"""(contains({text}, '"') AND ({text}) RLIKE r'\\A(?:{_RECORD_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\\z')"""


def prepend_open_quote(line: str) -> str:
    """Prepend a quote so that a line continuing a quoted field can be parsed as the start of a record."""
    return f"""('"' || {line})"""
