"""Training examples from conversations, one for each assistant reply.

Each example is a text in one template: all turns up to and including one assistant
reply, of which only that reply is trainable.  A turn is written as

    <|turn|>ROLE<|text|>TEXT<|end|>

All marks begin with ``<|``.  Inside roles and texts, and for the control strings of
other common templates too, a backslash goes between the first character and the
rest of a control string, one more than was there, so that no text can pose as a mark
and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Control strings: the marks above, then <s>, </s>, [INST] and [/INST].
_PLAIN = r"(<)(\\*)(\||/?s>)|(\[)(\\*)(/?INST\])"
_ESCAPED = r"(<)\\(\\*)(\||/?s>)|(\[)\\(\\*)(/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` with every control string broken by one more backslash."""
    return F.regexp_replace(text, _PLAIN, r"$1$4\\$2$5$3$6")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$4$2$5$3$6")


def _written(turn: Column) -> Column:
    return F.concat(F.lit(TURN), turn["role"], F.lit(TEXT), turn["text"], F.lit(END))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn, with everything before it as context.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part.  Turns
    are ordered by ``turn`` (nulls first), ties by role and text; repeated rows are
    repeated turns.  Null roles and texts count as empty.  Turns after the last
    assistant reply, or a conversation without any, give one more example that has no
    trainable part, so that every turn is in some example.

    Returns ``conv_id``, ``example`` (from 0), ``formatted``, and the code points under the
    loss mask, ``loss_start`` (from 0) and ``loss_chars``.  An example holds its whole
    context, so one task needs as much memory as one conversation takes.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        "turn", escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")
    )))
    last = F.size("turns") - 1
    whole = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    ends = F.filter(F.sequence(F.lit(0), last), lambda k: (F.get("turns", k)["role"] == "assistant") | (k == last))
    cut = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "at"))
    reply = F.get("turns", F.col("at"))
    before = F.concat(
        F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at")), _written), ""),
        F.lit(TURN), reply["role"], F.lit(TEXT),
    )
    parts = cut.select("conv_id", "example", before.alias("before"), reply.alias("reply"))
    return parts.select(
        "conv_id",
        F.col("example").cast("long").alias("example"),
        F.concat("before", "reply.text", F.lit(END)).alias("formatted"),
        F.length("before").cast("long").alias("loss_start"),
        F.when(F.col("reply.role") == "assistant", F.length("reply.text")).otherwise(0).cast("long").alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted example."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda piece: F.struct(
        unescaped(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the formatted examples hold of each conversation, read back from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break
    for each turn), ``loss_chars``, ``loss_sha256`` (all trainable text in order) and
    ``formatted_chars``, the length of all examples.
    """
    trained = unescaped(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    longest = F.max_by("formatted", "example")
    read = examples.withColumn("trained", trained).groupBy("conv_id").agg(
        read_turns(longest).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))), lambda x: x["trained"]), "").alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
