"""Formatting canonical turns as training text with a loss mask, with built-in functions only.

Inside a role or text, a backslash is doubled and each control string gets a backslash after its
first character. So no text can forge a turn, and the output can be read back exactly.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `start`, role, `separator`, text, `end`. `reserved` strings are escaped too."""

    start: str
    separator: str
    end: str
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for one, other in product(self.controls, repeat=2):
            tails = (one[cut:] for cut in range(one == other, len(one)))
            if any(tail.startswith(other) or other.startswith(tail) for tail in tails):
                raise ValueError(f"control strings {one!r} and {other!r} can overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        """The strings that never occur in an escaped text."""
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text without control strings."""
        firsts = (
            f"{re.escape(each[0])}(?={re.escape(each[1:])})" for each in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *firsts]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The text as it was before `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


BRACKETS = ChatTemplate("[INST]", "[/INST]", "</s>", ("<s>", "<<SYS>>", "<</SYS>>"))
CHATML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("<|endoftext|>",))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = BRACKETS,
    learned_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """`conv_id`, `part`, `n_parts`, `formatted` and `loss_spans` of canonical turns.

    A part covers `turns_per_part` turn numbers, so an endless conversation is spread over many
    tasks; its text is that of its parts in order. Each turn of a learned role has one span: the
    `start`, from 0, and `length` of its escaped text in the part, in code points.

    Turns with the same number are ordered by role and text, and repeated rows are all kept. Turns
    without a number come last. A null role or text is empty, and null is an id like any other.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    part = call_function("div", turn, lit(turns_per_part))
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    place = struct("conv_id", part.alias("part")).alias("place")
    n_parts = count("*").over(Window.partitionBy("place.conv_id"))
    places = turns.select(place).distinct().withColumn("n_parts", n_parts)
    # Shuffling first moves each text once, and not beside its escaped copy.
    rows = turns.select(place, turn.alias("turn"), role, text).repartition("place")

    start, separator, end = map(lit, (template.start, template.separator, template.end))
    rows = rows.withColumn("body", template.escape(col("text")))
    piece = concat(start, template.escape(col("role")), separator, "body", end)
    so_far = Window.partitionBy("place").orderBy("turn", "role", "text")
    stop = F.sum(F.length("piece")).over(
        so_far.rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumn("piece", piece).withColumn("stop", stop)

    length = F.length("body").cast("long")
    span_start = col("stop") - len(template.end) - length
    span = struct(span_start.alias("start"), length.alias("length"))
    pieces = sort_array(collect_list(struct("stop", "piece")))["piece"]
    spans = sort_array(collect_list(when(col("role").isin(*learned_roles), span)))
    formatted = array_join(pieces, "").alias("formatted")
    parts = (
        rows.groupBy("place")
        .agg(formatted, spans.alias("loss_spans"))
        .join(places, "place")
    )
    return parts.select("place.*", "n_parts", "formatted", "loss_spans")


def parse_turns(formatted: Column, template: ChatTemplate = BRACKETS) -> Column:
    """The array of `role` and `text` that a formatted text was made from."""

    def read(piece: Column) -> Column:
        inside = substr(piece, lit(len(template.start) + 1))
        role, text = (
            substring_index(inside, template.separator, side) for side in (1, -1)
        )
        return struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return transform(array_remove(split(formatted, re.escape(template.end)), ""), read)


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = BRACKETS
) -> Column:
    """The array of original texts under the loss mask."""

    def read(span: Column) -> Column:
        start = span["start"].cast("int")
        length = span["length"].cast("int")
        return template.unescape(substr(formatted, start + 1, length))

    return transform(spans, read)


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = BRACKETS
) -> DataFrame:
    """Read formatted parts back, and digest each conversation to compare it with its source.

    `turns_sha256` covers role, line break, text, line break of every turn, and `loss_sha256` the
    texts under the mask. A conversation of one part is digested where it lies. SHA-256 cannot be
    computed piecewise, so this audit, unlike formatting, gathers the parts of a longer one.
    """

    def lines(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], turn["text"], lit(""))

    def digests(turns: Column, learned: Column) -> Column:
        turns = array_join(turns, "")
        learned = array_join(learned, "")
        return struct(
            sha2(turns, 256).alias("turns_sha256"),
            F.length(learned).cast("long").alias("loss_chars"),
            sha2(learned, 256).alias("loss_sha256"),
        )

    formatted = col("formatted")
    single = col("n_parts") == 1
    read_back = {
        "turns": transform(parse_turns(formatted, template), lines),
        "learned": extract_loss_texts(formatted, col("loss_spans"), template),
    }
    one_of_several = when(~single, struct("part", "turns", "learned"))
    gathered = (
        parts.withColumns(read_back)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.max(when(single, digests(col("turns"), col("learned")))).alias("digests"),
            sort_array(collect_list(one_of_several)).alias("parts"),
        )
    )
    of_several = digests(flatten("parts.turns"), flatten("parts.learned"))
    digested = gathered.withColumn("digests", coalesce("digests", of_several))
    return digested.select("conv_id", "n_turns", "digests.*", "formatted_chars")
