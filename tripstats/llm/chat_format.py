"""Chat transcripts as training text, checked by reading them back.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with another
line break. A deterministic parser reads the result back. Where it does not recover the very turns
that went in, because a text holds control strings of its own, the turns at fault are written
again with those strings escaped. Escaping puts a backslash after the ``<``; a string that has some
already gets one more, so the parser always knows what was there before.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|break|>"
LEARNT_ROLE = "assistant"
_NAMES = r"\|(?:im_start|im_end|break)\|>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(\\*{_NAMES})", r"<\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*{_NAMES})", "<$1")


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def _written(turns: Column) -> Column:
    """The text of an array of (role, text), as they are."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t["role"]), t["text"], F.lit(END + "\n"))), "")


def _pieces(formatted: Column) -> Column:
    """What stands before each end mark; a correct text has nothing after the last one."""
    return F.split(formatted, re.escape(END) + "\n", -1)


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted chat; null if it does not follow the grammar."""
    pieces = _pieces(formatted)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def correct(piece: Column) -> Column:
        rest = F.substring(piece, F.lit(len(START) + 1), F.length(piece))
        return piece.startswith(START) & rest.contains("\n") & ~rest.contains(START) & ~rest.contains(END)

    def turn(piece: Column) -> Column:
        line = F.instr(piece, F.lit("\n"))
        role = F.substring(piece, F.lit(len(START) + 1), line - len(START) - 1)
        text = F.substring(piece, line + 1, F.length(piece))
        return F.struct(_unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), _unescaped(text).alias("text"))

    return F.when((F.element_at(pieces, -1) == "") & F.forall(turns, correct), F.transform(turns, turn))


def format_chats(conversations: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_mask of every conversation, its turns in the order of ``turn``.

    ``loss_mask`` has for each turn the characters to skip from its start and the number of
    characters to learn, which is 0 for all roles but the assistant's. Null roles and texts count
    as empty. Repeated rows are all kept; turns of one number are ordered by role and text, those
    without a number come first. Rows without conv_id form one conversation. A conversation
    is one text, so it must fit into one row. Other columns are ignored.
    """
    empty = F.lit("")
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), empty).alias("role"),
                    F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    collected = conversations.select(F.col("conv_id").cast("long"), turn.alias("row")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row")).alias("rows"))
    turns = collected.select("conv_id", F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    def safe(t: Column) -> Column:
        role = F.replace(_escaped(t["role"]), F.lit("\n"), F.lit(BREAK))
        return F.when(parse_turns(_written(F.array(t))).eqNullSafe(F.array(t)), t).otherwise(
            F.struct(role.alias("role"), _escaped(t["text"]).alias("text")))

    survives = parse_turns(_written(F.col("turns"))).eqNullSafe(F.col("turns"))
    written = turns.withColumn("written", F.when(survives, F.col("turns")).otherwise(F.transform("turns", safe)))
    mask = F.zip_with("turns", "written", lambda t, w: F.struct(
        F.length(_head(w["role"])).alias("skip"), F.when(t["role"] == LEARNT_ROLE, F.length(w["text"])).otherwise(0).alias("learn")))
    formatted = written.select("conv_id", "turns", _written(F.col("written")).alias("formatted"), mask.alias("loss_mask"))
    same = parse_turns(F.col("formatted")).eqNullSafe(F.col("turns"))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not read back as its turns")))
    return formatted.select("conv_id", checked.alias("formatted"), "loss_mask")


def learnt_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.zip_with(F.slice(_pieces(formatted), 1, F.size(loss_mask)), loss_mask,
                                   lambda piece, m: _unescaped(F.substring(piece, m["skip"] + 1, m["learn"]))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and checksums of what :func:`format_chats` wrote, read back from its text.

    They show whether two exports hold the same turns and the same text to learn.
    """
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        parse_turns(F.col("formatted")).alias("turns"),
                        learnt_text(F.col("formatted"), F.col("loss_mask")).alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
