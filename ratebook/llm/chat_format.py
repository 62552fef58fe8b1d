"""Conversations as one marked-up text each, with a training example for every assistant turn.

Template of a turn: ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Marks inside a text are escaped (a backslash goes between ``<`` and ``|``), so texts cannot
end their own turn, and reading a formatted text back gives every turn exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.text_columns import column

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no mark can begin: every ``<``, backslashes, ``|`` gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_written(role: Column) -> Column:
    """A role on one line: line feeds and percent signs as %0A and %25."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_read(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``examples``.

    Each turn of the trained role makes one example: the first ``context_chars`` characters of
    the formatted text (all earlier turns and the reply's own header) are its context, and
    only the ``target_chars`` after them, the reply, are trained on.  ``turn`` is the reply's
    place among the turns, from 0.  Contexts are prefixes of one stored text, so a long
    conversation takes no more space than its turns.

    Turns follow ``turn``, ties role and text; repeated rows are turns of their own.  Null
    roles and texts count as empty, null ``conv_id`` is one conversation, other columns are
    left out."""
    rows = turns.select(
        column("conv_id"),
        column("turn"),
        F.coalesce(column("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(column("text").cast("string"), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(START), _role_written(F.col("role")), F.lit("\n"))
    parts = rows.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("at"),
        F.length(head).alias("head_chars"),
        F.length(escaped(F.col("text"))).alias("text_chars"),
        F.concat(head, escaped(F.col("text")), F.lit(END + "\n")).alias("piece"),
        (F.col("role") == trained_role).alias("trained"),
        F.col("turn"), F.col("role"), F.col("text"),
    )
    before = F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    example = F.struct(F.col("at").alias("turn"), (before + F.col("head_chars")).alias("context_chars"), F.col("text_chars").alias("target_chars"))
    placed = parts.select("conv_id", F.struct("at", "piece").alias("piece"), F.when(F.col("trained"), example).alias("example"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"), F.array_sort(F.collect_list("example")).alias("examples"))
    return whole.select("conv_id", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "examples")


def training_examples(formatted: DataFrame, *others: str) -> DataFrame:
    """One row per example: ``conv_id``, ``turn``, ``context`` and ``target`` texts.

    With names of ``others``, these columns stay too, and a conversation without examples has
    one row with null for ``turn`` and the texts."""
    explode = F.explode_outer if others else F.explode
    rows = formatted.select("conv_id", "formatted", *others, explode("examples").alias("e"))
    context, text = F.col("e.context_chars").cast("int"), F.col("formatted")
    return rows.select("conv_id", *others, F.col("e.turn").alias("turn"), text.substr(F.lit(1), context).alias("context"), text.substr(context + 1, F.col("e.target_chars")).alias("target"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), as they went in."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        at = F.instr(piece, "\n")
        text = piece.substr(at + 1, F.length(piece) - at - len(END) - 1)
        return F.struct(_role_read(piece.substr(F.lit(1), at - 1)).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)
