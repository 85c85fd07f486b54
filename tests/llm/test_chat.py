"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cairnway.llm.chat import format_conversations, loss_texts
from cairnway.llm.chat_template import ChatTemplate
from cairnway.llm.queries import conversation_report
from cairnway.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, to_sorted_rows

TAGGED_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    roles={
        "user": ("<|user|>\n", "<|end|>\n"),
        "assistant": ("<|assistant|>\n", "<|end|>\n"),
    },
    other=("<|role|>", "<|text|>\n", "<|end|>\n"),
)


def _create_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def _generate_adversarial_rows(template: ChatTemplate) -> list[tuple]:
    rng = random.Random(4)
    markers = template.control_strings
    fragments = [
        *markers,
        *(m[0] for m in markers),
        *(m[1:] for m in markers),
        *"\\\\\\\n$é🚧 a",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "", "".join(markers)]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(12))),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 6))
    ]


def test_only_conflicting_content_is_escaped(spark):
    texts = ["C:\\ <b> [x]", "</s>[INST] ok", "[\\INST]", None]
    roles = ["system", "user", "assistant", None]
    rows = [(1, turn, *message) for turn, message in enumerate(zip(roles, texts))]
    result = format_conversations(_create_turns_df(spark, rows)).first()
    assert result.text == (
        "<s>[SYS]C:\\ <b> [x][/SYS][INST]<\\/s>[\\INST] ok[/INST]"
        "[REPLY][\\\\INST]</s>[ROLE][TEXT][/TEXT]"
    )
    assert (result.n_turns, result.n_escaped) == (4, 2)
    assert [result.text[start:][:length] for start, length in result.loss_spans] == [
        "[\\\\INST]"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_content_round_trips_without_control_string_injection(spark, template):
    rows = _generate_adversarial_rows(template)
    text = F.col("text")
    formatted = format_conversations(_create_turns_df(spark, rows[::-1]), template)
    parsed_cols = template.parse(text), loss_texts(text, F.col("loss_spans"), template)
    results = formatted.select("conv_id", "text", *parsed_cols).collect()
    assert len(results) == 150
    for conv_id, rendered, parsed, loss_segments in results:
        messages = [row[2:] for row in rows if row[0] == conv_id]
        assert list(map(tuple, parsed)) == messages
        assert loss_segments == [text for role, text in messages if role == "assistant"]
        markers = re.findall(
            "|".join(map(re.escape, template.control_strings)), rendered
        )
        assert len(markers) == 1 + sum(
            2 if role in template.roles else 3 for role, _ in messages
        )


def test_digests_for_edge_case_and_long_conversations(spark):
    ordered_turns = {
        1: [(None, "user", "first"), (0, None, None), *[(0, "assistant", "é🚧")] * 2],
        2: [(0, "assistant", "a [INST] <" * 50_000)],
        3: [(turn, "assistant", str(turn)) for turn in range(-5, 2_500)],
        None: [(0, "user", "a"), (0, "user", "b")],
    }

    def compute_digests(turns):
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = (sha256(text.encode()).hexdigest() for text in (lines, loss_text))
        return len(turns), next(digests), len(loss_text), next(digests)

    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in turns[::-1]
    ]
    turns = with_conflicting_columns(
        _create_turns_df(spark, rows), "part turns rendered level"
    )
    expected = [
        (conv_id, *compute_digests(turns)) for conv_id, turns in ordered_turns.items()
    ]
    assert_same_rows(conversation_report(turns).drop("formatted_chars"), expected)
    parts = format_conversations(turns).where("conv_id = 3").select("part", "n_turns")
    assert to_sorted_rows(parts) == [(0, 1024), (1, 1024), (2, 457)]


@pytest.mark.usefixtures("either_size")
def test_splits_into_fixed_size_parts_regardless_of_turn_numbers(spark):
    ordered_turns = {
        1: [(i * 10**9, "user", "far apart") for i in range(7)],
        2: [(0, "user", f"one number {i:03}") for i in range(200)],
        3: [
            (0, "system", "first"),
            *[(1, "user", "again")] * 300,
            (2, "assistant", "last"),
        ],
        None: [(None, "user", f"no number {i // 3:02}") for i in range(50)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    random.Random(5).shuffle(rows)
    formatted = format_conversations(_create_turns_df(spark, rows), turns_per_part=7)
    parts = formatted.select(
        "conv_id", "part", ChatTemplate().parse(F.col("text"))
    ).collect()
    assert {
        (conv_id, part): list(map(tuple, messages)) for conv_id, part, messages in parts
    } == {
        (conv_id, start // 7): [turn[1:] for turn in turns[start : start + 7]]
        for conv_id, turns in ordered_turns.items()
        for start in range(0, len(turns), 7)
    }


@pytest.mark.parametrize("apply", [format_conversations, conversation_report])
def test_handles_empty_input_and_uses_one_shuffle_without_python_udfs(spark, apply):
    assert apply(_create_turns_df(spark, [])).isEmpty()
    plan = physical_plan(apply(_create_turns_df(spark, [(1, 0, "user", "a")] * 9)))
    assert plan.count(") Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_ambiguous_template_raises(spark):
    overlapping = ChatTemplate(roles={"user": ("[U]", "##")})
    with pytest.raises(SparkRuntimeException, match="cannot express conversation 9"):
        format_conversations(
            _create_turns_df(spark, [(9, 0, "user", "#")]), overlapping
        ).collect()
    with pytest.raises(ValueError, match="opener"):
        ChatTemplate(roles={"user": ("[A]", "[B]"), "assistant": ("[A]", "[C]")})
