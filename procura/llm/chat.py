"""Turns conversations into training examples, one for each assistant reply.

A turn is written as ``### role: text</turn>`` and a line end.  Inside roles and
texts ``#``, ``<``, ``:`` (roles only) and the backslash are escaped, so no text can
imitate a marker, and undoing the escapes gives the text back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
#: Character and what stands for it; the backslash comes first when escaping and last when undoing it.
ESCAPES = [("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c")]


def escape(text: Column, role: bool = False) -> Column:
    for char, code in ESCAPES if role else ESCAPES[:3]:
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for char, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: the conversation up to and including that reply, with only the reply trainable.

    Takes rows (conv_id, turn, role, text).  Returns conv_id, example (position of its last turn, from 1), last
    (whether it holds the whole conversation), text, loss_start and loss_length (code points of ``text`` to train on,
    from 0).  Turns are ordered by turn, those without a number last, then by role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty; rows without conv_id form one conversation.  Turns after the
    last reply come in one more row with a loss_length of 0, so every turn can be read back."""
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit("### "), escape(t["role"], role=True), F.lit(": "))
    written = whole.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.concat(head(t), escape(t["text"]), F.lit(END)).alias("text"),
            F.char_length(escape(t["text"])).alias("length"),
        )).alias("turns"),
    )
    numbered = written.select("conv_id", "turns", F.posexplode("turns").alias("i", "own"))
    final = F.col("i") == F.size("turns") - 1
    text = F.array_join(F.slice(F.col("turns")["text"], F.lit(1), F.col("i") + 1), "")
    return (
        numbered.where(F.col("own.reply") | final)
        .select(
            "conv_id", (F.col("i") + 1).alias("example"), final.alias("last"), text.alias("text"),
            F.when(F.col("own.reply"), F.col("own.length")).otherwise(0).alias("loss_length"),
        )
        .select(
            "conv_id", "example", "last", "text",
            F.when(F.col("loss_length") == 0, F.char_length("text")).otherwise(F.char_length("text") - len(END) - F.col("loss_length")).alias("loss_start"),
            "loss_length",
        )
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Recovers each conversation from its examples: turns (role, text), loss_text (all text trained on, in order)
    and formatted_chars (length of all its examples)."""
    per_example = examples.select(
        "conv_id", "example", F.char_length("text").alias("chars"), F.when(F.col("last"), F.col("text")).alias("whole"),
        unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length"))).alias("loss"),
    )
    gathered = per_example.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss_text"),
        F.sum("chars").alias("formatted_chars"),
    )
    pieces = F.filter(F.split("whole", END), lambda x: x != "")
    turn = lambda x: F.struct(
        unescape(F.substring(F.substring_index(x, ": ", 1), F.lit(5), F.char_length(x))).alias("role"),
        unescape(F.substring(x, F.char_length(F.substring_index(x, ": ", 1)) + 3, F.char_length(x))).alias("text"),
    )
    return gathered.select("conv_id", F.transform(pieces, turn).alias("turns"), "loss_text", "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: per conversation its turns, their digest, the text trained on
    (length and digest) and the length of its examples."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(reply_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
