"""Format conversations as training text, with a loss mask flag on every segment."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.columns import quoted_col, text_or_empty

OUT_OF_ORDER = "out_of_order"


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing markers, and whether its text and closing marker count towards the training loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that defines the turn markers and the valid role order.

    ``transitions`` is a finite-state machine that maps each state to its allowed roles and their next states.
    The first entry is the initial state, and a conversation must end in one of ``final_states``. A role missing from
    ``roles`` is rendered as its name, ``name_end`` and its text, wrapped in the markers of ``other_role``.

    Markers inside a text are escaped by inserting ``escape`` after their first character; ``escape`` itself is doubled.
    """

    begin: str
    roles: Mapping[str, RoleFormat]
    other_role: RoleFormat
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        openings = [fmt.opening for fmt in self._formats]
        first_characters = {marker[:1] for marker in self.markers}
        if (
            len(set(openings)) < len(openings)
            or any(
                len(marker) < 2 or first_characters & set(marker[1:])
                for marker in self.markers
            )
            or any(
                marker.startswith(prefix)
                for marker, prefix in permutations(self.markers, 2)
            )
        ):
            raise ValueError(
                "markers need two characters and must not overlap, and each role needs its own opening"
            )
        if len(self.escape) != 1 or any(
            self.escape in marker for marker in self.markers
        ):
            raise ValueError("the escape must be one character that no marker holds")

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        turn_markers = chain.from_iterable(
            (fmt.opening, fmt.closing) for fmt in self._formats
        )
        return sorted({self.begin, self.name_end, *turn_markers})

    @property
    def _formats(self) -> list[RoleFormat]:
        return [*self.roles.values(), self.other_role]

    def escaped(self, text: Column) -> Column:
        """Escape the text so that it contains no markers."""
        text = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        for marker in self.markers:
            text = F.replace(
                text, F.lit(marker), F.lit(marker[0] + self.escape + marker[1:])
            )
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse :meth:`escaped` to recover the original text."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's opening, text and closing segments as structs of ``text`` and ``loss``."""

        def render_turn(fmt: RoleFormat, *name_parts: Column) -> Column:
            return F.array(
                _segment_struct(F.concat(F.lit(fmt.opening), *name_parts), False),
                _segment_struct(self.escaped(text), fmt.learn_text),
                _segment_struct(F.lit(fmt.closing), fmt.learn_closing),
            )

        role_cases = (
            F.when(role == name, render_turn(fmt)) for name, fmt in self.roles.items()
        )
        return F.coalesce(
            *role_cases,
            render_turn(self.other_role, self.escaped(role), F.lit(self.name_end)),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into turns, as structs of ``role`` and ``text``."""
        openings, closings = (
            _markers_pattern(getattr(fmt, attr) for fmt in self._formats)
            for attr in ("opening", "closing")
        )
        pattern = F.lit(f"(?s)({openings})(.*?)(?:{closings})")
        role_by_opening = _literal_map(
            {fmt.opening: F.lit(name) for name, fmt in self.roles.items()}
        )

        def parse_turn(opening: Column, body: Column) -> Column:
            name, text = (
                self.unescaped(F.substring_index(body, self.name_end, side))
                for side in (1, -1)
            )
            return F.struct(
                F.coalesce(role_by_opening[opening], name).alias("role"),
                text.alias("text"),
            )

        return F.zip_with(
            *(F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
            parse_turn,
        )

    def state_changes(self, roles: Column) -> Column:
        """Map each start state to the state reached after ``roles``, or to null if any transition is invalid."""
        transitions = {
            state: {role: F.lit(target) for role, target in row.items()}
            for state, row in self.transitions.items()
        }
        table = _literal_map(
            {state: _literal_map(row) for state, row in transitions.items()}
        )
        end_states = {
            state: F.aggregate(roles, F.lit(state), lambda acc, role: table[acc][role])
            for state in transitions
        }
        return _literal_map(end_states)


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    other_role=RoleFormat("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to each conversation.

    Returns the id, ``part``, ``n_parts``, ``segments``, their concatenated ``text``, ``state`` and ``valid``.

    A part holds at most ``turns_per_part`` rows, from a range of that many turn numbers. A typical conversation
    is therefore one row, and a longer one is split into ``n_parts`` rows, numbered from 0, even if its turn numbers tie.
    ``state`` is the template's state after the whole conversation, or ``out_of_order``, and ``valid`` indicates
    whether that is a final state. Invalid conversations are formatted too.

    Rows are ordered by turn (nulls last), then by role and text; duplicate rows are kept. A null role or text
    is treated as empty, and rows with a null id form one conversation. Other columns are ignored.
    """
    turn_number = F.coalesce(quoted_col(turn_col).cast("bigint"), F.lit(2**63 - 1))
    turn_range = F.call_function("div", turn_number, F.lit(turns_per_part))
    keyed_turns = turns.select(
        F.struct(quoted_col(id_col).alias("id"), turn_range.alias("stretch")).alias(
            "key"
        ),
        turn_number.alias("number"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    states = _compute_conversation_states(
        _chunk_turns(keyed_turns, ["number", "role"], turns_per_part), template
    )
    parts = _chunk_turns(keyed_turns, ["number", "role", "text"], turns_per_part).join(
        states, "key"
    )
    part_index = F.col("first_part") + F.col("piece")
    turn_segments = F.flatten(
        F.transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    bos_segments = F.array_repeat(
        _segment_struct(F.lit(template.begin), False), (part_index == 0).cast("int")
    )
    return parts.withColumn("segments", F.concat(bos_segments, turn_segments)).select(
        F.col("key.id").alias(id_col),
        part_index.alias("part"),
        "n_parts",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        "state",
        F.col("state").isin(*template.final_states).alias("valid"),
    )


def _chunk_turns(turns: DataFrame, fields: list[str], chunk_size: int) -> DataFrame:
    """Sort each turn range by ``fields`` and split it into chunks of up to ``chunk_size`` turns, indexed by ``piece``."""
    row_index = F.row_number().over(Window.partitionBy("key").orderBy(*fields)) - 1
    chunks = turns.withColumn("piece", F.floor(row_index / chunk_size)).groupBy(
        "key", "piece"
    )
    return chunks.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("turns"))


def _compute_conversation_states(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each turn range's ``first_part``, with its conversation's ``n_parts`` and end ``state``.

    Each part is evaluated from every start state, and the resulting transition maps are composed in order.
    """
    sort_key = F.struct("key.stretch", "piece").alias("order")
    step = F.struct(
        sort_key, template.state_changes(F.col("turns.role")).alias("changes")
    )
    conversations = parts.groupBy("key.id").agg(F.collect_list(step).alias("steps"))
    sorted_steps = F.array_sort(
        "steps",
        lambda left, right: F.when(left["order"] < right["order"], -1).otherwise(1),
    )
    initial_state = F.lit(next(iter(template.transitions)))
    state = F.coalesce(
        F.aggregate(sorted_steps, initial_state, lambda acc, x: x["changes"][acc]),
        F.lit(OUT_OF_ORDER),
    )
    end_states = conversations.select(
        "id", state.alias("state"), F.sort_array("steps.order").alias("parts")
    )
    indexed_parts = end_states.withColumn("n_parts", F.size("parts")).select(
        "*", F.posexplode("parts").alias("place", "part")
    )
    return indexed_parts.filter(F.col("part.piece") == 0).select(
        F.struct("id", "part.stretch").alias("key"),
        "state",
        "n_parts",
        F.col("place").alias("first_part"),
    )


def _segment_struct(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _literal_map(values: Mapping[str, Column]) -> Column:
    return F.create_map(
        *chain.from_iterable((F.lit(key), value) for key, value in values.items())
    )


def _markers_pattern(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))
