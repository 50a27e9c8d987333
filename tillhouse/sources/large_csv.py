"""Split large CSV files into records in parallel, with support for multiline fields.

A line's final quote state depends only on its content and its initial quote state. Each file block is therefore
evaluated for both initial states, and one pass over the block summaries resolves the actual state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.sources.csv_grammar import (
    prepend_open_quote,
    ends_in_quotes,
    split_fields,
)
from tillhouse.sources.scratch import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_BLOCK_WINDOW = "PARTITION BY path, block ORDER BY position"
_FILE_WINDOW = "PARTITION BY path ORDER BY block"


def record_texts(raw_lines: DataFrame, max_length: int) -> DataFrame:
    """Assemble rows of ``file``, ``block`` and ``line`` into data records with ``file``, ``text`` and ``field_count``.

    Records longer than ``max_length`` characters are invalid, and an unterminated quote can make one span a whole
    file. For oversized multiline records, fields are counted line by line and ``text`` is null. For all others,
    ``field_count`` is null and can be derived from ``text``.
    """
    lines = _assign_record_numbers(raw_lines).where("record > 1")
    content = r"IF(NOT ends_inside AND endswith(line, '\r'), left(line, length(line) - 1), line)"
    single_line = lines.where("begins AND NOT ends_inside").selectExpr(
        "file", f"{content} AS text", "NULL AS field_count"
    )

    fragments = lines.where("inside OR ends_inside").withColumn("line", expr(content))
    delimiter_count = (
        f"size({split_fields(f'IF(inside, {prepend_open_quote('line')}, line)')}) - 1"
    )
    record_stats = fragments.groupBy("file", "record").agg(
        expr(f"sum(length(line) + 1) - 1 > {max_length} AS oversized"),
        expr(f"IF(every(ends_inside), 0, sum({delimiter_count}) + 1) AS field_count"),
    )
    grouped = fragments.join(
        record_stats.where("NOT oversized"), ["file", "record"], "semi"
    ).groupBy("file", "record")
    multiline = grouped.agg(
        expr(
            r"array_join(sort_array(collect_list((block, position, line))).line, '\n') AS text"
        )
    )
    oversized = record_stats.where("oversized").selectExpr(
        "file", "NULL", "field_count"
    )
    return single_line.union(multiline.selectExpr("file", "text", "NULL")).union(
        oversized
    )


def _assign_record_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add each line's ``record`` number, record start flag (``begins``) and ``inside``/``ends_inside`` quote state."""
    lines = raw_lines.selectExpr(
        "*", "file.file_path AS path", "monotonically_increasing_id() AS position"
    ).selectExpr(
        "*",
        f"{ends_in_quotes('line')} AS opens",
        f"{ends_in_quotes(prepend_open_quote('line'))} AS stays",
    )
    count_sql = rf"count_if(NOT {{}} AND line NOT IN ('', '\r')) OVER ({_BLOCK_WINDOW} {_CUMULATIVE_FRAME})"
    line_states = _with_quote_states(lines, _BLOCK_WINDOW).selectExpr(
        "*",
        f"{count_sql.format('if_outside')} AS begun_outside",
        f"{count_sql.format('if_inside')} AS begun_inside",
    )
    # Materialize so that the summaries and the lines see the same blocks and positions.
    line_states = materialize(line_states)

    summaries = line_states.groupBy("path", "block").agg(
        expr("max_by(IF(if_outside, stays, opens), position) AS opens"),
        expr("max_by(IF(if_inside, stays, opens), position) AS stays"),
        expr("max(begun_outside) AS begun_outside"),
        expr("max(begun_inside) AS begun_inside"),
    )
    offset = f"coalesce(sum(IF(if_outside, begun_inside, begun_outside)) OVER ({_FILE_WINDOW} {_PRECEDING_FRAME}), 0)"
    blocks = _with_quote_states(summaries, _FILE_WINDOW).selectExpr(
        "path", "block", "if_outside AS entered", f"{offset} AS base"
    )
    return line_states.join(blocks, ["path", "block"]).selectExpr(
        "file",
        "block",
        "position",
        "line",
        "base + IF(entered, begun_inside, begun_outside) AS record",
        "IF(entered, if_inside, if_outside) AS inside",
        r"NOT inside AND line NOT IN ('', '\r') AS begins",
        "IF(inside, stays, opens) AS ends_inside",
    )


def _with_quote_states(transitions: DataFrame, window: str) -> DataFrame:
    """Flag whether each row starts inside quotes, for both initial window states (``if_outside``, ``if_inside``).

    A row ends inside quotes if it starts outside and ``opens`` is true, or starts inside and ``stays`` is true. Each
    transition thus preserves, toggles or sets the state, so the state is the last value set plus the toggles since.
    """
    toggle_count = (
        f"count_if(opens AND NOT stays) OVER ({window} {_PRECEDING_FRAME}) AS flips"
    )
    last_set = f"last(IF(opens = stays, int(opens) + flips, NULL), true) OVER ({window} {_PRECEDING_FRAME}) AS last_set"
    return (
        transitions.selectExpr("*", toggle_count)
        .selectExpr("*", last_set)
        .selectExpr(
            *transitions.columns,
            "(coalesce(last_set, 0) + flips) % 2 = 1 AS if_outside",
            "(coalesce(last_set, 1) + flips) % 2 = 1 AS if_inside",
        )
    )
