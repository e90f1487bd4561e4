"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import (
    get_physical_plan,
    has_python_udf,
    read_table_rows,
    table,
    sorted_rows,
)
from tillcast.llm.chat import ChatTemplate, format_conversations
from tillcast.llm.queries import chat_digests, corpus_table, formatted_chats

SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
# The closing marker is self-overlapping, so a text ending in half of it only collides with it after rendering.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "^", {"user": ("@u", "**"), "assistant": ("@a", "**")}, ("@o", "@t", "**")
)
FRAGMENTS = [
    *"<>[]&;*@^\n\\$ \U0001f600",
    "</s>",
    "<s>",
    "[INST]",
    "[TEXT]",
    "[ROLE]",
    "&#60;",
    "&#38;",
    "@u",
]


def make_turns_df(spark, rows):
    return table(spark, SCHEMA, rows).selectExpr(
        "*", "'x' AS part", "'x' AS turns", "'x' AS formatted"
    )


def expected_digests(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn, role or "", text or ""))
    chats.pop(None, None)
    for conv_id, turns in chats.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_only_conflicting_text_and_applies_loss_only_to_replies(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] a<b"),
        (1, 1, "user", "x[0] & <b>"),
        (1, 3, "tool", "&#60;"),
    ]
    (chat,) = format_conversations(make_turns_df(spark, rows)).collect()
    reply = "&#60;/s>&#91;INST] a<b"
    assert (
        chat.formatted
        == f"<s>[INST]x[0] & <b>[/INST][REPLY]{reply}</s>[ROLE]tool[TEXT]&#38;#60;[/ROLE]"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [reply]


@pytest.mark.parametrize("template", [ChatTemplate(), OVERLAPPING_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    rows = [
        (
            k // 5,
            k,
            rng.choice(["user", "assistant", "system", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for k in range(3000)
    ]
    digests = chat_digests(make_turns_df(spark, rows), template).drop("formatted_chars")
    assert sorted_rows(digests) == sorted_rows(expected_digests(rows))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", None),
        (1, None, "user", "last"),
        (1, 1, None, "no role"),
        (None, 0, "user", "no chat"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
    ]
    rows += [
        (3, 0, "assistant", "long </s> " * 100_000),
        *((4, k, "assistant", str(k)) for k in range(20_000)),
    ]
    assert sorted_rows(
        chat_digests(make_turns_df(spark, rows)).drop("formatted_chars")
    ) == sorted_rows(expected_digests(rows))


def test_splits_long_conversation_into_parts(spark):
    parts = format_conversations(
        make_turns_df(spark, [(1, k, "user", str(k)) for k in range(3)]),
        turns_per_part=2,
    )
    expected = [(0, "<s>[INST]0[/INST][INST]1[/INST]"), (1, "<s>[INST]2[/INST]")]
    assert sorted_rows(parts.select("part", "formatted")) == expected


@pytest.mark.parametrize(
    "user", [("<s>", "."), ("[ROLE]:", "."), ("a&b", "."), ("", ".")]
)
def test_rejects_ambiguous_template(user):
    with pytest.raises(ValueError):
        ChatTemplate(markers={"user": user})


def test_round_trip_validation_runs_before_shuffle(spark):
    plan = get_physical_plan(
        format_conversations(
            make_turns_df(spark, [(1, 0, "user", "hello")]).repartition(2)
        )
    )
    assert plan.index("Exchange hashpartitioning(conv_id") < plan.index(
        "the template cannot express a turn"
    )


def test_handles_empty_input(spark):
    assert chat_digests(make_turns_df(spark, [])).count() == 0


def test_stored_conversations_round_trip_without_python_udfs(spark, medium_dir):
    digests = chat_digests(corpus_table(spark, medium_dir, "conversations")).drop(
        "formatted_chars"
    )
    assert sorted_rows(digests) == sorted_rows(
        expected_digests(read_table_rows(medium_dir, "conversations", *SCHEMA))
    )
    assert not has_python_udf(digests) and not has_python_udf(
        formatted_chats(spark, medium_dir)
    )
