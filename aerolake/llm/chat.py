"""Chat training examples: one per assistant turn, with all earlier turns as context.

Only the reply of an example is trainable.  Turns after the last reply form a
final example with nothing trainable, so the output holds the whole
conversation and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Double the bar after ``<``, so that no control string is left in ``text``."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, example, context, target, closing`` for rows of ``conv_id, turn, role, text``.

    The text to train on is ``context + target + closing``, with loss on
    ``target`` alone (null if the example has none).  Null text and role count
    as empty, rows without ``conv_id`` form one conversation, rows that repeat
    a turn are ordered by role and text.  A new line in a role is escaped.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<|n"))
    turn = F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    convs = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    heads = convs.select("conv_id", "turns", F.posexplode("turns").alias("i", "t"))
    reply = F.col("t.role") == "assistant"
    shown = F.when(reply, F.col("i")).otherwise(F.col("i") + 1)
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), shown), lambda t: F.concat(
        F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")
    opening = F.when(reply, F.lit(START + "assistant\n")).otherwise("")
    return heads.filter(reply | (F.col("i") == F.size("turns") - 1)).select(
        "conv_id", F.col("i").alias("example"), F.concat(context, opening).alias("context"),
        F.when(reply, F.col("t.text")).alias("target"), F.when(reply, END + "\n").otherwise("").alias("closing"))


def read_back(examples: DataFrame) -> DataFrame:
    """Digest of every conversation, taken from its formatted examples alone."""
    whole = F.concat("context", F.coalesce("target", F.lit("")), "closing")
    convs = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("whole"), F.sum(F.length(whole)).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", "target")))).alias("loss"))
    split = F.split("whole", r"<\|im_start\|>")
    parts = F.slice(split, F.lit(2), F.size(split) - 1)
    convs = convs.select("conv_id", "formatted_chars", parts.alias("parts"), F.array_join(
        F.transform("loss", lambda x: unescape(x["target"])), "").alias("loss"))

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(1), F.length(part) - len(END) - 1)
        at = F.instr(body, "\n")
        role = unescape(F.replace(F.substring(body, F.lit(1), at - 1), F.lit("<|n"), F.lit("\n")))
        return F.concat(role, F.lit("\n"), unescape(F.substring(body, at + 1, F.length(body))), F.lit("\n"))

    return convs.select(
        "conv_id", F.size("parts").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("parts", turn), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
