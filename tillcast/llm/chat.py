"""Render conversations as training text that is verified to parse back into the same turns.

The grammar is ``start (opening body closing)*``, where the markers identify the role and a body contains no control
string. Each turn is rendered, parsed and compared with its source at increasing escape levels until it round-trips, so
text that needs no escaping is left unchanged. The full conversation then gets the same round-trip check. Rendering,
escaping and parsing are all column expressions.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillcast.options import validate_int_range

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# From weakest to strongest: escape nothing, complete control strings, or every character that could start one.
ESCAPE_LEVELS = NOTHING, CONTROLS, SPECIALS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    A control string must not contain ``&`` or another control string, or start with ``#``, ``;`` or a digit.

    Roles missing from ``markers`` use the fallback format ``other[0] role other[1] text other[2]``. Characters are
    escaped as ``&#code;``, so even a tokenizer cannot mistake an escaped control string for a real one.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls
        openings = [self.start, *self._openings, self.other[1]]
        ambiguous = any(a != b and a in b for a in controls for b in controls) or len(
            set(openings)
        ) < len(openings)
        if ambiguous or not all(
            re.fullmatch(r"[^&#;\d][^&]*", control) for control in controls
        ):
            raise ValueError(
                "control strings must not hold '&' or each other, and no two roles may open alike"
            )

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of structs with ``role`` and unescaped ``text``."""
        rendered_turns = regexp_extract_all(formatted, lit(self._turn_pattern), 0)
        return transform(rendered_turns, lambda turn: self._parse_turn(turn))

    def least_escaping(self, role: Column, text: Column) -> Column:
        """Return the lowest level in ``ESCAPE_LEVELS`` at which the turn round-trips through rendering and parsing."""
        expected = array(struct(role.alias("role"), text.alias("text")))
        attempts = (
            when(
                self.parse(concat(*self.render_turn(role, text, lit(level))))
                == expected,
                level,
            )
            for level in ESCAPE_LEVELS
        )
        return coalesce(*attempts, raise_error("the template cannot express a turn"))

    def render_turn(
        self, role: Column, text: Column, escape_level: Column
    ) -> tuple[Column, Column, Column]:
        """Render a turn's opening marker, body and closing marker at one of the ``ESCAPE_LEVELS``."""
        fallback_opening = concat(
            lit(self.other[0]), self._escape(role, escape_level), lit(self.other[1])
        )
        opening = coalesce(self._marker(role, 0), fallback_opening)
        return (
            opening,
            self._escape(text, escape_level),
            coalesce(self._marker(role, 1), lit(self.other[2])),
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text of an escaped body."""
        for char in reversed(self._specials):
            text = replace(text, lit(_to_char_reference(char)), lit(char))
        return text

    @property
    def _openings(self) -> list[str]:
        return [opening for opening, _ in self.markers.values()] + [self.other[0]]

    @property
    def _controls(self) -> list[str]:
        return sorted(
            {
                self.start,
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    @property
    def _specials(self) -> list[str]:
        """The escape character, followed by the distinct first characters of the control strings."""
        return ["&", *sorted({control[0] for control in self._controls})]

    @property
    def _turn_pattern(self) -> str:
        """Regex for one turn. Groups: opening marker, fallback role name, and body up to the next control string."""
        control = _regex_alternation(self._controls)
        plain_text = f"[^{re.escape(''.join(self._specials[1:]))}]*+"
        content = f"({plain_text}(?:(?!{control}).{plain_text})*+)"
        fallback_opening = f"{_regex_alternation(self.other[:1])}{content}{_regex_alternation(self.other[1:2])}"
        return f"(?s)(?:({_regex_alternation(self._openings[:-1])})|{fallback_opening}){content}{control}"

    def _marker(self, role: Column, index: int) -> Column:
        by_role = map_from_arrays(
            lit(list(self.markers)),
            lit([pair[index] for pair in self.markers.values()]),
        )
        return try_element_at(by_role, role)

    def _parse_turn(self, rendered_turn: Column) -> Column:
        opening, name, body = (
            regexp_extract(rendered_turn, self._turn_pattern, group)
            for group in (1, 2, 3)
        )
        known_role = try_element_at(
            map_from_arrays(lit(self._openings[:-1]), lit(list(self.markers))), opening
        )
        return struct(
            coalesce(known_role, self.unescape(name)).alias("role"),
            self.unescape(body).alias("text"),
        )

    def _escape(self, text: Column, escape_level: Column) -> Column:
        escaped = when(escape_level == NOTHING, text).when(
            escape_level == CONTROLS, self._escape_controls(text)
        )
        return escaped.otherwise(self._escape_all(text))

    def _escape_controls(self, text: Column) -> Column:
        for control in self._controls:
            text = replace(
                text, lit(control), lit(_to_char_reference(control[0]) + control[1:])
            )
        return text

    def _escape_all(self, text: Column) -> Column:
        for char in self._specials:
            text = replace(text, lit(char), lit(_to_char_reference(char)))
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format each conversation, returning ``conv_id``, ``part``, the ``formatted`` text and its ``segments``.

    Each segment has ``text`` and ``loss``, the loss mask, which is true only for the bodies of the trained role.
    Per-turn round-trip checks run before the shuffle, so that work stays distributed even for a huge conversation.
    A conversation is a single string and must fit in one row. For unbounded conversations, ``turns_per_part`` splits
    them by turn number into parts that are formatted in separate tasks; otherwise ``part`` is 0.

    Rows are ordered by ``turn``, nulls last, with ties broken by role and text. Null text and roles become empty
    strings. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are dropped. Empty input gives an
    empty result.
    """
    role, text = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    part = (
        floor(col("turn") / validate_int_range("turns_per_part", turns_per_part))
        if turns_per_part
        else lit(0)
    )
    cleaned = turns.dropna(subset="conv_id").select(
        "conv_id", part.cast("long").alias("part"), "turn", role, text
    )
    with_escape_level = cleaned.withColumn(
        "escaping", template.least_escaping(col("role"), col("text"))
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text", "escaping"))
    )
    conversations = with_escape_level.groupBy("conv_id", "part").agg(
        sorted_turns.alias("turns")
    )

    def build_segments(turn: Column) -> Column:
        opening, body, closing = template.render_turn(
            turn["role"], turn["text"], turn["escaping"]
        )
        return array(
            _make_segment(opening),
            _make_segment(body, turn["role"] == template.trained_role),
            _make_segment(closing),
        )

    segments = concat(
        array(_make_segment(lit(template.start))),
        flatten(transform("turns", build_segments)),
    )
    rendered = conversations.withColumn("segments", segments).withColumn(
        "formatted", array_join("segments.text", "")
    )
    expected = transform(
        "turns",
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    round_trips = template.parse(col("formatted")) == expected
    validated = when(round_trips, col("formatted")).otherwise(
        raise_error("a conversation did not parse back")
    )
    return rendered.select("conv_id", "part", validated.alias("formatted"), "segments")


def _make_segment(text: Column, loss: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _regex_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"
