"""Chat transcripts as training text, made and read back with Spark expressions alone.

A message is ``<|im_start|>role``, a new line, its text and ``<|im_end|>``, then a new line.
Turns of one role in a row share a message, with ``<|im_sep|>`` between their texts. In roles and
texts, ``&`` is written ``&amp;``, ``<|`` is ``&lt;|``, and a role's new lines are ``&nl;``, so
that no text can imitate a mark and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>"


def _swap(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    return _swap(text, ("&", "&amp;"), ("<|", "&lt;|"))


def unescape(text: Column) -> Column:
    return _swap(text, ("&lt;|", "<|"), ("&nl;", "\n"), ("&amp;", "&"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``loss_spans`` has the start and end, in characters of ``formatted``, of every text that the
    ``learned`` role wrote. Null roles and texts are empty. Turns are sorted by number, null first,
    then by role and text; repeated rows are turns of their own. Rows without a conversation
    id form one conversation. An empty table gives no rows.

    A conversation becomes one string, so its turns meet in one task; Spark allows 2 GB.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), _swap(escape(F.coalesce(role, F.lit(""))), ("\n", "&nl;")).alias("role"),
                 escape(F.coalesce(text, F.lit(""))).alias("text")).alias("said"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def begins(said: Column, at: Column) -> Column:
        return (at == 0) | (F.get("turns", at - 1)["role"] != said["role"])

    # Each turn with what stands before its text: a new message's head, or a mark inside one.
    pieces = F.transform("turns", lambda said, at: F.struct(
        F.when(at == 0, F.lit("")).when(begins(said, at), F.lit(END)).otherwise(F.lit("")).alias("close"),
        F.when(begins(said, at), F.concat(F.lit(START), said["role"], F.lit("\n"))).otherwise(F.lit(NEXT)).alias("open"),
        said["text"].alias("text"), (said["role"] == learned).alias("learned")))
    merged = sorted_turns.select("conv_id", pieces.alias("pieces")).select(
        "conv_id", "pieces",
        F.concat(F.array_join(F.transform("pieces", lambda x: F.concat(x["close"], x["open"], x["text"])), ""),
                 F.lit(END)).alias("formatted"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def advance(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["close"]) + F.length(piece["open"])
        end = start + F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return merged.select("conv_id", "formatted", F.aggregate("pieces", state, advance, lambda x: x["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of ``role, text``."""
    messages = F.filter(F.split(formatted, r"\Q<|im_start|>\E"), lambda x: x != "")

    def turns(message: Column) -> Column:
        head = F.instr(message, "\n")
        role = F.substring(message, F.lit(1), head - 1)
        body = F.substring(message, head + 1, F.length(message) - head - len(END))
        return F.transform(F.split(body, r"\Q<|im_sep|>\E"),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, joined."""
    return F.array_join(F.transform(loss_spans, lambda x: unescape(
        F.substring(formatted, x["start"] + 1, x["end"] - x["start"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read turns and learned text back, and digest both."""
    said = read_turns(F.col("formatted"))
    return format_chats(turns).select(
        "conv_id", "formatted", said.alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
               .cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
