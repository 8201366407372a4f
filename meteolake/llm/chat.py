"""Conversations as training text with a loss mask, in Spark expressions only.

A message is ``<|im_start|>role``, a line end, its text and ``<|im_end|>``.  Adjacent turns of one role
share a message, with ``<|im_next|>`` between them so that they can be told apart again.  Strings in a
text that look like control tokens, also those of other common templates, get a ``~`` after their first
character; ``unescape`` takes it away, so the text survives whole and no reader mistakes it for a mark.

The model learns from what assistants say: ``loss_spans`` gives these parts of the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT = "<|im_start|>", "<|im_end|>", "<|im_next|>"
#: The start, the tildes so far and the rest of a control string.
_CONTROL = r"([<\[])(~*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])~(~*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans`` (start, length in UTF-8 bytes).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Null text and
    role count as empty; a line end in a role becomes a space.  Rows with the same turn number stay, ordered by role and text.
    """
    role, text = F.translate(F.coalesce("role", F.lit("")), "\n", " "), F.coalesce("text", F.lit(""))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    # A turn opens a message or, with the role of the turn before it, goes on with that turn's message.
    opening = lambda t: F.concat(F.lit(START), escape(t.role), F.lit("\n"))
    pieces = ordered.select("conv_id", F.transform("turns", lambda t, i: F.struct(
        t.role.alias("role"), F.when(i == 0, opening(t)).when(F.get("turns", i - 1).role == t.role, NEXT).otherwise(F.concat(F.lit(END), opening(t))).alias("head"),
        escape(t.text).alias("body"))).alias("pieces"))

    def add(so_far: Column, piece: Column) -> Column:
        start, size = so_far.size + F.octet_length(piece.head), F.octet_length(piece.body).cast("long")
        span = F.struct(start.alias("start"), size.alias("length"))
        return F.struct((start + size).alias("size"), F.when(piece.role == "assistant", F.array_append(so_far.spans, span)).otherwise(so_far.spans).alias("spans"))

    nothing = F.struct(F.lit(0).cast("long").alias("size"), F.array().cast("array<struct<start: bigint, length: bigint>>").alias("spans"))
    return pieces.select(
        "conv_id", F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body)), ""), F.lit(END)).alias("formatted"),
        F.aggregate("pieces", nothing, add, lambda whole: whole.spans).alias("loss_spans"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """``turns`` (role, text) of each conversation, read back from ``formatted``; other columns stay."""
    def turns_of(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        texts = F.split(F.substring(message, F.length(head) + 2, F.length(message)), F.lit(r"\Q" + NEXT + r"\E"), -1)
        role = unescape(F.substring(head, F.lit(len(START) + 1), F.length(head)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    messages = F.split("formatted", r"\Q" + END + r"\E", -1)
    return formatted.withColumn("turns", F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns_of)))


def loss_text(formatted: DataFrame) -> Column:
    """What the model learns to say, as one string: the spans under the loss mask, unescaped."""
    text = formatted["formatted"].cast("binary")
    said = lambda span: unescape(F.substring(text, (span.start + 1).cast("int"), span.length.cast("int")).cast("string"))
    return F.array_join(F.transform(formatted["loss_spans"], said), "")
