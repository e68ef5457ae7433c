"""Format conversations for training from a declarative template, with a loss flag per text segment."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are learned, and which role may follow which.

    ``order`` is a finite-state machine: from a state (the last role, or
    ``start``) to the roles allowed next. ``final`` are the roles that a
    conversation may end with. Both markers must begin with ``<|``.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant", "tool")}
    )
    final: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Text in which no control string can begin: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _one_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _as_given(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def _first_bad_turn(roles: Column, template: ChatTemplate) -> Column:
    """The index of the first turn that the order forbids; the number of turns if it may not end there; else null."""
    allowed = F.create_map(*[x for state, after in template.order.items() for x in (F.lit(state), F.array(*map(F.lit, after)))])
    begin = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def step(seen: Column, role: Column) -> Column:
        fine = F.coalesce(F.array_contains(F.try_element_at(allowed, seen["state"]), role), F.lit(False))
        bad = F.when(seen["bad"].isNull() & ~fine, seen["at"]).otherwise(seen["bad"])
        return F.struct(role.alias("state"), (seen["at"] + 1).alias("at"), bad.alias("bad"))

    def end(seen: Column) -> Column:
        return F.when(seen["bad"].isNull() & ~seen["state"].isin(*template.final), seen["at"]).otherwise(seen["bad"])

    return F.aggregate(roles, begin, step, end)


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: (conv_id, segments, bad_turn).

    ``turns`` has conv_id, turn, role and text. ``segments`` is the formatted
    conversation as an array of (text, loss): the loss flag is set on the
    texts of learned roles alone, not on markers. ``bad_turn`` is null where
    the turn order is right; conversations out of order are formatted too.

    Turns are taken by number, those without one first; equal numbers by role
    and text; repeated rows are turns of their own. Null roles and texts count
    as empty, rows with a null conv_id form one conversation, and other columns
    are ignored. A conversation is one row, whatever its length.
    """
    clean = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("_turn"))
    chats = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), _one_line(turn["role"]), F.lit("\n"))
        parts = [(head, F.lit(False)), (escape(turn["text"]), turn["role"].isin(*template.learned)), (F.lit(template.turn_end), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return chats.select("conv_id", F.flatten(F.transform("_turns", segments)).alias("segments"), _first_bad_turn(F.col("_turns.role"), template).alias("bad_turn"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation as one string."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns of a formatted string, as an array of (role, text)."""
    marked = F.slice(F.split(formatted, _literal(template.turn_end), -1), 1, F.greatest(F.size(F.split(formatted, _literal(template.turn_end), -1)) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(template.turn_start) + 1), F.char_length(part))
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.char_length(role) + 2, F.char_length(body))
        return F.struct(_as_given(role).alias("role"), unescape(text).alias("text"))

    return F.transform(marked, turn)


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format all conversations and describe each by what its output reads back as."""
    chats = format_chats(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = chats.select("conv_id", "bad_turn", "formatted", read_turns(F.col("formatted"), template).alias("turns"), read_learned(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(lines).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "bad_turn",
    )
