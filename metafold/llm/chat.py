"""Chat formatting: one training string for each conversation, built with Spark expressions only.

A block holds the turns that one speaker has in a row::

    [INST]system[TEXT]Be brief.[/INST][INST]user[TEXT]Hello[NEXT]Anyone there?[/INST]<s>Hi!</s>

Marks inside texts are escaped with one more backslash after their bracket, so
texts can be read back exactly and can't end a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPEAKER = "assistant"  # whose texts are learned
MARKS = r"(/?s>|/?INST\]|TEXT\]|NEXT\])"  # after their bracket


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARKS, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + MARKS, "$1$2$3")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``formatted``.

    ``segments`` are the pieces of the string in order, each with ``loss``, true
    for the (escaped) texts of the assistant; ``formatted`` is all of them
    joined.  Turns go by turn number, then role, then text; a null number comes
    first.  Null roles and texts read as empty, and repeated rows stay.  Rows
    with a null conversation id form a conversation of their own.  Other
    columns are ignored; an empty table gives no rows.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    chats = turns.select(F.col(conv_col).alias(conv_col), turn.alias("t")).groupBy(conv_col).agg(F.sort_array(F.collect_list("t")).alias("turns"))
    role_at = lambda i: F.get("turns", i)["role"]

    def pieces(t: Column, i: Column) -> Column:
        learned = t["role"] == SPEAKER
        opening = F.when(learned, F.lit("<s>")).otherwise(F.concat(F.lit("[INST]"), escape(t["role"]), F.lit("[TEXT]")))
        closing = F.when(learned, F.lit("</s>")).otherwise(F.lit("[/INST]"))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.when(role_at(i - 1).eqNullSafe(t["role"]), F.lit("[NEXT]")).otherwise(opening), F.lit(False)),
            piece(escape(t["text"]), learned),
            piece(F.when(role_at(i + 1).eqNullSafe(t["role"]), F.lit("")).otherwise(closing), F.lit(False)),
        )

    segments = chats.select(conv_col, F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""

    def block(b: Column) -> Column:
        learned = b.startswith("<s>")
        head = F.instr(b, "[TEXT]")
        role = F.when(learned, F.lit(SPEAKER)).otherwise(unescape(F.substr(b, F.lit(7), head - 7)))
        body = F.when(learned, F.substr(b, F.lit(4), F.length(b) - 7)).otherwise(F.substr(b, head + 6, F.length(b) - head - 12))
        return F.transform(F.split(body, r"\[NEXT\]"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.split(formatted, r"(?=<s>|\[INST\])"), block))


def loss_text(segments: Column) -> Column:
    """All text that a model learns from, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and sums up what can be read back from the result.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars, loss_sha256 (all text under the loss mask) and
    formatted_chars.
    """
    chats = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
