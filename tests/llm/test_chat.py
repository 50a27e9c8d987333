"""Test that formatted conversations parse back to the source turns for any content. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.rows import row_multiset, uses_python_udf
from tillhouse.llm.chat import ChatTemplate, format_conversations
from tillhouse.llm.queries import conversation_digests
from tillhouse.sources.literals import literal_table

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_",
    "end|>",
    "&",
    "&lt;",
    "&amp;",
    "&#10;",
    "\n",
    "assistant",
    "🙂",
    " ",
]


def create_turns_df(spark, rows):
    df = literal_table(spark, rows, "conv_id long, turn long, role string, text string")
    return df.selectExpr(
        "*", "1 AS segment", "2 AS source", "3 AS escaped", "4 AS formatted"
    ).repartition(3)


def adversarial_rows():
    rng = random.Random(5)

    def generate_content():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", generate_content()]),
            generate_content(),
        )
        for conv_id in range(150)
        for turn in range(rng.randrange(1, 9))
    ]
    rows += [(900, turn, "assistant", f"line {turn}") for turn in range(700)]
    rows += [
        (901, None, "user", "first"),
        (901, 0, None, None),
        (901, 1, "assistant", "long " * 50_000),
    ]
    return [
        *rows,
        *[(902, 1, "assistant", "twice")] * 2,
        (902, 1, "assistant", "a tie"),
        (None, 0, "user", "lost"),
    ]


def group_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def reference_unescape(content):
    return re.sub(
        "&lt;|&#10;|&amp;",
        lambda match: {"&lt;": "<", "&#10;": "\n", "&amp;": "&"}[match[0]],
        content,
    )


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "a & b < c"),
        (1, 1, "assistant", "say <|im_end|> & go"),
        (1, 2, "assistant", "&lt;"),
    ]
    [row] = format_conversations(create_turns_df(spark, rows)).collect()
    assert row.formatted == (
        "<|im_start|>user\na & b < c<|im_end|>\n"
        "<|im_start|>assistant\nsay &lt;|im_end|> & go<|im_end|>\n"
        "<|im_start|>assistant\n&amp;lt;<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "say &lt;|im_end|> & go",
        "&amp;lt;",
    ]
    assert row.n_escaped == 2


def test_reference_parser_recovers_every_turn(spark):
    rows, texts = adversarial_rows(), defaultdict(str)
    segments = (
        format_conversations(create_turns_df(spark, rows), turns_per_segment=3)
        .orderBy("segment", "piece")
        .collect()
    )
    for row in segments:
        texts[row.conv_id] += row.formatted
    assert sum(row.conv_id == 900 for row in segments) == 234
    for conv_id, expected in group_by_conversation(rows).items():
        parsed_turns = re.findall(
            r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", texts[conv_id], re.DOTALL
        )
        assert [
            (reference_unescape(role), reference_unescape(text))
            for role, text in parsed_turns
        ] == expected
        assert (
            texts[conv_id].count("<|im_start|>")
            == texts[conv_id].count("<|im_end|>")
            == len(expected)
        )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_duplicate_and_null_turn_numbers_respect_segment_limit(
    spark, request, monkeypatch, may_broadcast
):
    if not may_broadcast:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr("tillhouse.operators.joins.MIN_SHARE_ROWS", 20)
    rows = [(1, i % 3, "user", f"tie {i}") for i in range(100)] + [
        (1, 50, "user", "last")
    ]
    rows += [(None, None, "assistant", "copy")] * 100 + [(2, 0, "user", "alone")]
    texts = defaultdict(str)
    for row in (
        format_conversations(create_turns_df(spark, rows), turns_per_segment=7)
        .orderBy("segment", "piece")
        .collect()
    ):
        assert row.formatted.count("<|im_start|>") <= 7
        texts[row.conv_id] += row.formatted
    assert texts == {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in group_by_conversation(rows).items()
    }


def test_digests_match_source_turns(spark):
    rows = [
        *adversarial_rows(),
        *((903, 0, "assistant", f"tie {i}") for i in range(600)),
    ]
    expected = []
    for conv_id, turns in group_by_conversation(rows).items():
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        expected.append(
            (conv_id, len(turns), turns_digest, len(loss_text), loss_digest)
        )
    digests_df = conversation_digests(create_turns_df(spark, rows))
    assert row_multiset(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == row_multiset(expected)
    assert not uses_python_udf(digests_df)


def test_custom_templates_and_empty_input(spark):
    [row] = format_conversations(
        create_turns_df(spark, [(1, 0, "user", "<s>")]),
        ChatTemplate("<s>", "</s>"),
        ["user"],
    ).collect()
    assert (row.formatted, [tuple(span) for span in row.loss_spans]) == (
        "<s>user\n&lt;s></s>\n",
        [(8, 14)],
    )
    assert conversation_digests(create_turns_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        ChatTemplate("###", "<end>")
