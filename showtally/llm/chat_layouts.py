"""Turning prompt, instruction and message records into canonical turns, with built-in functions.

A layout declares which nested fields hold a conversation. Its fingerprint is the hash of those
field paths, in which `[]` marks an array, and a table's own fingerprint selects its layout. If a
table merges files of several layouts, each row is fingerprinted by the paths that it fills.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    inline_outer,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

_TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """One turn of a fixed role. Its text is the non-empty `paths`, set apart by blank lines."""

    role: str
    paths: tuple[str, ...]
    omit_if_empty: bool = False

    def turns(self, values: Mapping[str, Column]) -> Column:
        """The array of turns, given the value at each path."""
        texts = (nullif(values[path].cast("string"), lit("")) for path in self.paths)
        turns = F.array(_build_turn(lit(self.role), concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.omit_if_empty
            else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Turns that name their role: one, or one for each element of an array.

    A text that lies in a further array is made of parts, which are joined by line breaks.
    """

    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The paths that the turns are read from."""
        return self.role, self.text

    def turns(self, values: Mapping[str, Column]) -> Column:
        """The array of turns, given the value at each path."""

        def turn(role: Column, text: Column) -> Column:
            in_parts = self.text.count("[]") > self.role.count("[]")
            role = role.cast("string")
            renamed = coalesce(_map_lookup(self.aliases, role), role)
            return _build_turn(
                renamed, array_join(text, "\n") if in_parts else text.cast("string")
            )

        roles = values[self.role]
        texts = values[self.text]
        return (
            zip_with(roles, texts, turn)
            if "[]" in self.role
            else F.array(turn(roles, texts))
        )


@dataclass(frozen=True)
class Layout:
    """A record's turns in order. `position` is the path of the turn number, if records have one."""

    name: str
    parts: tuple[FixedRoleTurn | MessageTurns, ...]
    optional: tuple[str, ...] = ()
    position: str | None = None

    @property
    def paths(self) -> set[str]:
        """Every path that the layout reads."""
        return {
            self.position,
            *chain.from_iterable(part.paths for part in self.parts),
        } - {None}

    @property
    def required(self) -> set[str]:
        """The paths without which the layout does not apply."""
        return self.paths - set(self.optional)

    def fingerprints(self) -> Iterator[str]:
        """One for each choice among the optional paths."""
        for size in range(len(self.optional) + 1):
            for chosen in combinations(self.optional, size):
                yield schema_fingerprint(self.required.union(chosen))


_SYSTEM_TURN = FixedRoleTurn("system", ("system",), omit_if_empty=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def exchange_layout(name: str, prompt: str, answer: str, *context: str) -> Layout:
    """A user's prompt with optional context, and its answer, after an optional `system` text."""
    parts = (
        _SYSTEM_TURN,
        FixedRoleTurn("user", (prompt, *context)),
        FixedRoleTurn("assistant", (answer,)),
    )
    return Layout(name, parts, ("system", *context))


def message_layout(name: str, role: str, text: str) -> Layout:
    """An array of messages, after an optional `system` text."""
    return Layout(
        name, (_SYSTEM_TURN, MessageTurns(role, text, _ROLE_ALIASES)), ("system",)
    )


LAYOUTS = (
    Layout("turn_rows", (MessageTurns("role", "text"),), position="turn"),
    exchange_layout("prompt_completion", "prompt", "completion"),
    exchange_layout("prompt_response", "prompt", "response"),
    exchange_layout("question_answer", "question", "answer", "context"),
    exchange_layout("instruction_output", "instruction", "output", "input"),
    exchange_layout("instruction_response", "instruction", "response", "context"),
    message_layout("messages", "messages[].role", "messages[].content"),
    message_layout("message_parts", "messages[].role", "messages[].content[].text"),
    message_layout("content_parts", "contents[].role", "contents[].parts[].text"),
    message_layout("speakers", "conversations[].from", "conversations[].value"),
)


def field_paths(kind: DataType, prefix: str = "") -> Iterator[str]:
    """The path of every leaf of a schema."""
    if isinstance(kind, StructType):
        for child in kind:
            yield from field_paths(
                child.dataType, f"{prefix}.{child.name}".removeprefix(".")
            )
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{prefix}[]")
    else:
        yield prefix


def schema_fingerprint(paths: Iterable[str]) -> str:
    """A hash of the paths that does not depend on their order."""
    return sha256(",".join(sorted(paths)).encode()).hexdigest()[:16]


def to_canonical_turns(
    records: DataFrame, id_column: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """A row of `conv_id`, `turn`, `role`, `text`, `layout` and `fingerprint` for each turn.

    Columns that complete no layout are ignored, and a table without any layout is an error. Null
    roles and texts become empty, and repeated records give repeated turns. No record is lost: one
    that has no turn, or fits no single layout of a merged table, gives a row with a null `layout`.
    """
    available = set(field_paths(records.schema))
    usable = [layout for layout in layouts if layout.required <= available]
    if not usable:
        raise ValueError(f"no layout fits the fields {sorted(available)}")
    paths = sorted(available & set().union(*(layout.paths for layout in usable)))
    absent = {path: lit(None) for layout in usable for path in layout.optional}
    values = absent | {path: _value_at(path) for path in paths}
    names = {
        mark: layout.name
        for layout in reversed(usable)
        for mark in layout.fingerprints()
    }

    filled = concat_ws(",", *(when(values[path].isNotNull(), path) for path in paths))
    of_table = schema_fingerprint(paths)
    of_row = substring(sha2(filled, 256), 1, 16)
    mark = lit(of_table) if of_table in names else of_row
    name = _map_lookup(names, mark)
    turns = coalesce(
        *(
            when(name == each.name, _build_numbered_turns(each, values))
            for each in usable
        )
    )
    marked = records.select(
        col(id_column).alias("conv_id"), mark.alias("fingerprint"), turns.alias("turns")
    )
    layout = when(col("role").isNotNull(), _map_lookup(names, col("fingerprint")))
    return marked.select("conv_id", inline_outer("turns"), "fingerprint").select(
        "conv_id", "turn", "role", "text", layout.alias("layout"), "fingerprint"
    )


def _build_numbered_turns(layout: Layout, values: Mapping[str, Column]) -> Column:
    first = (values[layout.position] if layout.position else lit(0)).try_cast("long")
    parts = (
        coalesce(part.turns(values), F.array().cast(_TURNS)) for part in layout.parts
    )

    def number(turn: Column, place: Column) -> Column:
        return struct((first + place).alias("turn"), turn["role"], turn["text"])

    return transform(concat(*parts), number)


def _build_turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _map_lookup(table: Mapping[str, str], key: Column) -> Column:
    entries = create_map(*map(lit, chain.from_iterable(table.items())))
    return try_element_at(entries.cast("map<string, string>"), key)


def _value_at(path: str, within: Column | None = None) -> Column:
    """The value at a path, inside as many arrays as the path passes through."""
    fields, array, rest = path.partition("[]")
    for name in filter(None, fields.split(".")):
        within = col(name) if within is None else within[name]
    return (
        transform(within, lambda element: _value_at(rest, element)) if array else within
    )
