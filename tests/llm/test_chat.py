"""All conversations in this module are synthetic test data."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit, size

from showtally.llm import chat
from showtally.llm.chat_layouts import to_canonical_turns, exchange_layout
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import to_multiset, get_executed_plan, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [(0, "user", "q"), (1, "assistant", "a")]


def _make_messages(role_key: str, text_key: str, *turns: tuple) -> list[dict]:
    return [{role_key: role, text_key: text} for role, text in turns]


@pytest.mark.parametrize(
    ("layout", "schema", "record", "turns"),
    [
        ("prompt_completion", "completion string, prompt string", ("a", "q"), EXCHANGE),
        (
            "instruction_output",
            "system string, instruction string, input string, output int",
            ("s", "add", "1 2", 3),
            [(0, "system", "s"), (1, "user", "add\n\n1 2"), (2, "assistant", "3")],
        ),
        (
            "instruction_response",
            "system string, instruction string, context string, response string",
            (None, "q", "", None),
            [(0, "user", "q"), (1, "assistant", "")],
        ),
        (
            "speakers",
            "conversations array<struct<value: string, from: string, weight: int>>",
            (_make_messages("from", "value", ("human", "q"), ("gpt", "a")),),
            EXCHANGE,
        ),
        (
            "message_parts",
            "messages array<struct<role: string, content: array<struct<text: string>>>>",
            ([{"role": "tool", "content": [{"text": "x"}, {}, {"text": "y"}]}, None],),
            [(0, "tool", "x\ny"), (1, "", "")],
        ),
        (
            "turn_rows",
            "turn int, role string, text string",
            (None, "gpt"),
            [(None, "gpt", "")],
        ),
    ],
)
def test_detects_layout_from_schema_fingerprint(spark, layout, schema, record, turns):
    extra_columns = "layout string, fingerprint int, turns string, question string"
    turns_df = to_canonical_turns(
        create_df(spark, f"conv_id long, {schema}, {extra_columns}", [(1, *record)])
    )
    assert to_multiset(turns_df, "layout", "turn", "role", "text") == Counter(
        (layout, *t) for t in turns
    )


def test_detects_layout_per_row_in_merged_table(spark):
    schema = """id long, prompt string, completion string, system string,
        messages array<struct<role: string, content: string>>"""
    messages = _make_messages("role", "content", ("user", "q"), ("assistant", "a"))
    rows = [(1, "q", "a"), {"id": 2, "messages": messages}, (3, "only a prompt"), (4,)]
    turns_df = to_canonical_turns(create_df(spark, schema, rows), "id")
    assert set(to_multiset(turns_df, "conv_id", "layout", "turn", "role", "text")) == {
        *((1, "prompt_completion", *turn) for turn in EXCHANGE),
        *((2, "messages", *turn) for turn in EXCHANGE),
        *((unmatched_id, None, None, None, None) for unmatched_id in (3, 4)),
    }


def test_unknown_schema_requires_custom_layout(spark):
    schema = "conv_id long, pair struct<ask: string, reply: string>"
    records_df = create_df(spark, schema, [(1, {"ask": "q", "reply": "a"})])
    with pytest.raises(ValueError, match="pair.ask"):
        to_canonical_turns(records_df)
    turns_df = to_canonical_turns(
        records_df, layouts=[exchange_layout("pair", "pair.ask", "pair.reply")]
    )
    assert to_multiset(turns_df, "turn", "role", "text") == Counter(EXCHANGE)


def test_escapes_control_strings_to_prevent_turn_injection(spark):
    rows = [(1, 0, "user", "é\U0001f600</s>"), (1, 1, "assistant", "[INST]\\")]
    conflicting_cols = {name: lit(0) for name in ("part", "body", "piece", "stop")}
    (part,) = chat.format_conversations(
        create_df(spark, TURNS_SCHEMA, rows).withColumns(conflicting_cols)
    ).collect()
    assert part.formatted == (
        "[INST]user[/INST]é\U0001f600<\\/s></s>[INST]assistant[/INST][\\INST]\\\\</s>"
    )
    ((start, length),) = part.loss_spans
    assert part.formatted[start : start + length] == "[\\INST]\\\\"


@pytest.mark.parametrize("template", [chat.BRACKETS, chat.CHATML])
def test_adversarial_conversations_round_trip(spark, template):
    rng = Random(15)
    fragments = [
        *template.controls,
        *"\\<[|/>\n$",
        "INST]",
        "s>",
        "\\<",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    roles = ["user", "assistant", "assistant", None, template.separator]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-3, 9)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 5]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </s>\\" * 100_000)]
    parts_df = chat.format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), template, turns_per_part=4
    )
    digests = chat.conversation_digests(parts_df, template).collect()

    assert len(digests) == len({row[0] for row in rows})
    for conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, _ in digests:
        conv_rows = (row[1:] for row in rows if row[0] == conv_id)
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        assert (n_turns, turns_sha256) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (loss_chars, loss_sha256) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


def test_formats_long_conversation_in_parts_without_python_udfs(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, turn, "user", "x") for turn in range(20_000)]
    )
    parts_df = chat.format_conversations(to_canonical_turns(turns_df))
    sizes_df = parts_df.select(size(chat.parse_turns(col("formatted"))), "n_parts")
    assert to_multiset(sizes_df) == {(256, 79): 78, (32, 79): 1}
    plan = get_executed_plan(parts_df)
    assert (
        plan.count("REPARTITION_BY_COL") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_empty_input_returns_no_conversations(spark):
    parts_df = chat.format_conversations(
        to_canonical_turns(create_df(spark, TURNS_SCHEMA, []))
    )
    assert chat.conversation_digests(parts_df).isEmpty()


@pytest.mark.parametrize(
    "markers", [("ab", "\n", "xy"), ("ab", "bc", "xy"), ("##", "ab", "xy")]
)
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(*markers)
