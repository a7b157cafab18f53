"""Tests for chat event processing and formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm.chat import EVENT_KINDS, ChatTemplate, fold_events, format_chats
from tests.llm.made_up import table
from tests.support import collect_sorted

EVENT_SCHEMA = (
    "conv_id long, message_id long, seq long, kind string, role string, text string"
)
TEMPLATE = ChatTemplate()


def test_format_chats_folds_events_and_renders_template(spark):
    event_log = [
        (1, 1, 7, "delta", None, "lo</s>"),
        (1, 0, 1, "delta", "user", "Hu"),
        (1, 1, 2, "delta", "assistant", "What?"),
        (1, 0, 3, "edit", None, "Hi"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Hel"),
        (1, 1, 6, "delta", None, "Hel"),
        (1, 2, 8, "delta", "user", "oops"),
        (1, 2, 9, "delete", None, None),
        (1, 1, 10, "thumbs_up", None, "!"),
        (1, 1, 11, None, None, "!"),
        (None, None, 1, "delta", None, "c"),
        (None, None, 1, "edit", None, "b"),
        (None, None, None, "delta", None, "a"),
    ]
    events = table(spark, EVENT_SCHEMA, event_log).withColumns(
        {name: lit("clash") for name in ("part", "step", "end")}
    )
    assert collect_sorted(
        format_chats(events), "conv_id", "n_turns", "text", "loss_spans"
    ) == [
        (None, 1, "[ROLE][TEXT]bc[/ROLE]", []),
        (1, 2, r"[INST]Hi[/INST][REPLY]Hello<\/s></s>", [(22, 32)]),
    ]
    assert format_chats(table(spark, EVENT_SCHEMA, [])).collect() == []


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng, event_log, state = random.Random(0), [], {}
    for seq in range(3000):
        key, (kind,) = (rng.randrange(5), rng.randrange(60)), rng.choices(
            EVENT_KINDS, [1, 1, 8, 1]
        )
        event_log.append((*key, seq, kind, "user", f"<{seq}>"))
        if kind != "delta":
            state[key] = None if kind == "delete" else f"<{seq}>"
        elif state.setdefault(key, "") is not None:
            state[key] += f"<{seq}>"
    messages = fold_events(
        table(spark, EVENT_SCHEMA, rng.sample(event_log + event_log[::3], 4000)),
        part_messages=16,
    )
    expected = sorted((*key, text) for key, text in state.items() if text)
    assert collect_sorted(messages, "conv_id", "message_id", "text") == expected


def test_adversarial_turns_round_trip_and_long_conversation_is_split(spark):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.controls,
        *(control[:-1] for control in TEMPLATE.controls),
        *"\\\\[]<>/\n 😀$",
        "INST]",
        "s>",
    ]
    roles = ["user", "assistant", "system", "tool", "", "[TEXT]\\"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
        for _ in range(999)
    ]
    turns.append(("assistant", "long\\ " * 50_000))
    events = table(
        spark,
        EVENT_SCHEMA,
        [(1, index, index, "delta", *turn) for index, turn in enumerate(turns)],
    )
    rendered = format_chats(events, part_messages=100)
    decoded_columns = TEMPLATE.parse(col("text")), TEMPLATE.masked_text(
        col("text"), col("loss_spans")
    )
    parts = rendered.orderBy("part").select(*decoded_columns).collect()
    assert (
        len(parts) == 10
        and [tuple(turn) for parsed_turns, _ in parts for turn in parsed_turns] == turns
    )
    assert "".join(masked for _, masked in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert (
        rendered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turns={"user": ("###", "</u>")})
