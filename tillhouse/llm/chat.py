"""Format conversations as training text with a loss mask and round-trip validation, using only Spark SQL functions.

The grammar is ``(START role LF text END LF)*``. Content is escaped only when necessary. Each turn is rendered,
parsed and compared with its source; on a mismatch, it is rendered again at the next escape level. The assembled
text is validated the same way, so content cannot inject or hide a turn.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimension
from tillhouse.sources.scratch import materialize

TURNS_PER_SEGMENT = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end delimiters for a turn. Both must be angle-bracket tags so that they cannot overlap."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def __post_init__(self) -> None:
        for tag in (self.start, self.end):
            if (
                tag[:1] + tag[-1:] != "<>"
                or set(tag[1:-1]) & set("<>&\n\\")
                or self.start == self.end
            ):
                raise ValueError(
                    "Control strings must be two different tags such as <|im_start|> and <|im_end|>"
                )

    def render(self, turn: Column) -> Column:
        """Render one turn from its already escaped ``role`` and ``text``."""
        return F.concat(
            F.lit(self.start),
            turn["role"],
            F.lit("\n"),
            turn["text"],
            F.lit(self.end + "\n"),
        )

    def parse(self, text: Column) -> Column:
        """Parse rendered text into an array of structs with unescaped ``role`` and ``text``.

        Every start delimiter begins a turn. The role ends at the first line feed, and the text at the first end
        delimiter. A turn parses as null unless it ends with exactly that delimiter and a line feed.
        """

        def parse_turn(part: Column) -> Column:
            content = F.substring_index(part, self.end, 1)
            role = F.substring_index(content, "\n", 1)
            body = F.substr(content, F.length(role) + 2)
            is_well_formed = (
                part == F.concat(content, F.lit(self.end + "\n"))
            ) & content.contains("\n")
            return F.when(is_well_formed, _turn_struct(unescape(role), unescape(body)))

        parts = F.split(text, rf"\Q{self.start}\E")
        return F.transform(
            F.filter(parts, lambda part, index: (index > 0) | (part != "")), parse_turn
        )

    def escapes(self, turn: Column) -> list[Column]:
        """Return the turn at each escape level: none, delimiters only, and everything the parser interprets."""
        tags = [(tag, "&lt;" + tag[1:]) for tag in (self.start, self.end)]
        entities = [("&", "&amp;"), *tags]
        return [
            turn,
            _turn_struct(
                _replace_all(turn["role"], tags), _replace_all(turn["text"], tags)
            ),
            _turn_struct(
                _replace_all(turn["role"], [*entities, ("\n", "&#10;")]),
                _replace_all(turn["text"], entities),
            ),
        ]


def unescape(content: Column) -> Column:
    """Replace escape sequences with their original characters."""
    return _replace_all(content, [("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&")])


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with the chat template.

    Returns ``conv_id``, ``segment``, ``piece``, ``formatted``, ``loss_spans`` and ``n_escaped`` (the number of escaped
    turns). Each span holds the ``start`` and ``end`` code point offsets in ``formatted`` of one text whose role is in
    ``trained_roles``. A segment covers ``turns_per_segment`` consecutive turn numbers, and is split into pieces if
    duplicate or null numbers push it over that many turns. This keeps a long conversation from overloading one row
    or task. Concatenate its rows in segment and piece order to reconstruct it.

    A null role or text is treated as empty, and text is never truncated. Null turn numbers sort first, in a null
    segment. Rows with the same turn number are all kept, ordered by role and text. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    source = _turn_struct(
        *(
            F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
            for name in ("role", "text")
        )
    )
    segment = F.floor(F.col("turn") / turns_per_segment)
    df = turns.select(
        "conv_id", segment.alias("segment"), "turn", source.alias("source")
    )
    df = _split_large_segments(df, turns_per_segment)

    source, escaped = F.col("source"), F.col("escaped")
    candidates = [
        F.when(template.parse(template.render(candidate)) == F.array(source), candidate)
        for candidate in template.escapes(source)
    ]
    df = df.withColumn("escaped", F.coalesce(*candidates))
    # Most turns need no escaping, so null out the identical copy to avoid shuffling their text twice.
    df = df.withColumn("escaped", F.when(escaped != source, escaped))

    output_turn = F.coalesce(escaped, source)
    turn_window = Window.partitionBy("conv_id", "segment", "piece").orderBy(
        "turn", "source"
    )
    turn_end = F.sum(F.length(template.render(output_turn))).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    text_end = F.col("turn_end") - len(template.end) - 1
    span = F.struct(
        (text_end - F.length(output_turn["text"])).alias("start"), text_end.alias("end")
    )
    segments = (
        df.withColumn("turn_end", turn_end)
        .groupBy("conv_id", "segment", "piece")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("turn_end", "source", "escaped"))
            ).alias("turns"),
            F.sort_array(
                F.collect_list(F.when(source["role"].isin(list(trained_roles)), span))
            ).alias("loss_spans"),
            F.count("escaped").alias("n_escaped"),
        )
    )
    rendered = F.transform(
        "turns",
        lambda turn: template.render(F.coalesce(turn["escaped"], turn["source"])),
    )
    validated = F.when(
        template.parse(F.col("formatted")) == F.col("turns.source"), F.col("formatted")
    )
    error = F.raise_error(
        F.format_string("Conversation %s does not parse back to its turns", "conv_id")
    )
    return segments.withColumn("formatted", F.array_join(rendered, "")).select(
        "conv_id",
        "segment",
        "piece",
        validated.otherwise(error).alias("formatted"),
        "loss_spans",
        "n_escaped",
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span, then concatenate with no separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(
                formatted,
                (span["start"] + 1).cast("int"),
                (span["end"] - span["start"]).cast("int"),
            )
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _split_large_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``piece`` column, which is 0 unless the segment exceeds ``max_turns``. The size check reads no text."""
    keyed = df.withColumn("key", F.struct("conv_id", "segment"))
    oversized_keys = materialize(
        keyed.groupBy("key").count().where(F.col("count") > max_turns).select("key")
    )
    if oversized_keys.isEmpty():
        return df.selectExpr("*", "0L AS piece")
    # Use the input partition id as the last sort key so that even exact duplicates spread across partitions.
    oversized_df = (
        join_dimension(
            keyed.withColumn("reader", F.spark_partition_id()),
            oversized_keys,
            "key",
            "semi",
        )
        .orderBy("conv_id", "turn", "source", "reader")
        .selectExpr(
            *df.columns, f"monotonically_increasing_id() DIV {max_turns} AS piece"
        )
    )
    regular_df = join_dimension(keyed, oversized_keys, "key", "anti").selectExpr(
        *df.columns, "0L AS piece"
    )
    return regular_df.unionByName(materialize(oversized_df))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _replace_all(content: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        content = F.replace(content, F.lit(old), F.lit(new))
    return content
