"""Convert chat logs to training text: aggregate events into messages, then render them with a loss mask.

An event log has the columns `conv_id`, `message_id` (the message's position in its conversation), `seq` (the
event's position in the log), `kind`, `role` and `text`. The event kinds are:

- `delta` appends streamed text to its message.
- `edit` replaces the message's text.
- `regenerate` discards the current attempt and starts a new one from its own text and subsequent deltas.
- `delete` removes the message, unless a later edit or regeneration restores it.

All steps are Spark SQL expressions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from riskloom.functions.columns import sql_literals, aliased_columns, over_clause

# Events with the same sequence number are applied in this order.
EVENT_KINDS = ("regenerate", "edit", "delta", "delete")

_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "message_id")
_ESCAPE = "\\"


def _default_turn_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit each role's turns.

    Roles missing from `turns` are rendered as `other[0]`, the role, `other[1]`, the text, `other[2]`. Text is
    escaped by doubling backslashes and inserting a backslash after the first character of any control string.
    """

    turns: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_turn_delimiters
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self.controls
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or _ESCAPE in control for control in controls
        ):
            raise ValueError(
                "control strings must differ, have two or more characters, and hold no backslash"
            )
        for left in controls:
            for right in controls:
                suffix_overlaps = any(
                    right.startswith(left[start:]) for start in range(1, len(left))
                )
                if suffix_overlaps or (left != right and left in right):
                    raise ValueError(
                        f"the control strings {left} and {right} can overlap"
                    )

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        return [
            *(control for pair in self.turns.values() for control in pair),
            *self.other,
        ]

    def escape(self, text: Column) -> Column:
        """Escape the text so that it contains no control strings."""
        text = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        for control in self.controls:
            text = replace(text, lit(control), lit(control[0] + _ESCAPE + control[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a turn with the given role."""
        opening = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        closing = lit(self.other[2])
        for role_name, (prefix, suffix) in self.turns.items():
            opening = when(role == role_name, prefix).otherwise(opening)
            closing = when(role == role_name, suffix).otherwise(closing)
        return opening, closing

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of turns, each a struct of `role` and `text`."""
        closings = [suffix for _, suffix in self.turns.values()] + [self.other[2]]
        segments = F.filter(
            split(rendered, "|".join(map(re.escape, closings))),
            lambda segment: segment != "",
        )

        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(segment: Column) -> Column:
            role = substr(
                substring_index(segment, self.other[1], 1), lit(len(self.other[0]) + 1)
            )
            parsed_turn = build_turn(
                self.unescape(role), substring_index(segment, self.other[1], -1)
            )
            for role_name, (prefix, _) in self.turns.items():
                known_role_turn = build_turn(
                    lit(role_name), substr(segment, lit(len(prefix) + 1))
                )
                parsed_turn = when(
                    segment.startswith(prefix), known_role_turn
                ).otherwise(parsed_turn)
            return parsed_turn

        return transform(segments, parse_turn)

    def masked_text(self, rendered: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss spans."""
        span_texts = transform(
            loss_spans,
            lambda span: substr(rendered, span.start + 1, span.end - span.start),
        )
        return self.unescape(array_join(span_texts, ""))


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), part_messages: int = 256
) -> DataFrame:
    """Render the final state of each conversation by applying `fold_events`, then `render_messages`."""
    return render_messages(fold_events(events, part_messages), template)


def fold_events(events: DataFrame, part_messages: int = 256) -> DataFrame:
    """Aggregate an event log into final messages: `conv_id`, `part`, `message_id`, `role` and `text`.

    The log is partitioned by conversation. Long conversations are further split into parts of `part_messages`
    consecutive message ids, so that no conversation has to fit in a single task.

    Redelivered events are deduplicated. Ties on `seq` are broken by EVENT_KINDS order, then by text; a null
    `seq` sorts first. Each message takes the first non-null role among its events. Null texts and roles become
    empty strings, and null ids are grouped like any other id. Events with a null or unknown kind are dropped,
    and extra columns are ignored.
    """
    deduplicated_events = (
        events.filter(f"kind IN ({sql_literals(EVENT_KINDS)})")
        .select(
            "conv_id",
            "message_id",
            "seq",
            "kind",
            "role",
            *aliased_columns(text="coalesce(text, '')"),
        )
        .withColumn("part", expr(f"message_id div {part_messages}"))
        .repartition(*_PART_KEYS)
        .distinct()
    )
    ordered_window = over_clause(
        *_MESSAGE_KEYS,
        order=f"seq, array_position(array({sql_literals(EVENT_KINDS)}), kind), text, role",
    )
    message_window = over_clause(*_MESSAGE_KEYS)
    events_since_reset = (
        deduplicated_events.selectExpr("*", f"row_number() {ordered_window} AS step")
        .selectExpr(
            "*",
            f"max(if(kind != 'delta', step, 0)) {message_window} AS last_reset",
            f"min_by(role, if(role IS NOT NULL, step, NULL)) {message_window} AS first_role",
        )
        .filter("step >= last_reset")
    )
    agg_exprs = aliased_columns(
        role="coalesce(max(first_role), '')",
        text="array_join(sort_array(collect_list(struct(step, text))).text, '')",
        deleted="bool_or(kind = 'delete')",
    )
    return (
        events_since_reset.groupBy(*_MESSAGE_KEYS)
        .agg(*agg_exprs)
        .filter("NOT deleted")
        .drop("deleted")
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render one row per conversation part: `conv_id`, `part`, `n_turns`, `text` and `loss_spans`.

    Concatenating the parts in order gives the full conversation. A loss span is the half-open range
    [`start`, `end`) covering a trained role's text, in zero-based code point offsets within the part.
    """
    opening, closing = template.frame(col("role"))
    turns = messages.select(
        *_MESSAGE_KEYS,
        col("role").isin(*template.trained_roles).alias("is_trained"),
        opening.alias("opening"),
        template.escape(col("text")).alias("body"),
        closing.alias("closing"),
    )
    cumulative_length = f"sum(length(opening) + length(body) + length(closing)) {over_clause(*_PART_KEYS, order='message_id')}"
    turns_with_offsets = turns.selectExpr(
        "*", f"int({cumulative_length} - length(closing)) AS end"
    )
    return turns_with_offsets.groupBy(*_PART_KEYS).agg(
        *aliased_columns(
            n_turns="count(*)",
            text="array_join(sort_array(collect_list(struct(end, concat(opening, body, closing) AS turn))).turn, '')",
            loss_spans="sort_array(collect_list(if(is_trained, struct(end - length(body) AS start, end), NULL)))",
        )
    )
