"""Chat training examples: one per assistant turn, with all turns before it as context.

A turn is written as ``<|im_start|>role``, a line end, the text, ``<|im_end|>``
and a line end.  Inside texts, ``<`` and ``|`` are kept apart by one more
backslash than the text has there, so no text can imitate a mark and every
text can be read back.

Edge cases: a null text or role is empty; turns with equal numbers are ordered
by role and text; repeated rows are repeated turns; rows with a null
conversation id form one conversation; turns after the last reply are kept in
a final example without a trainable part; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role ends at the line end, so its own line ends are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def chat_examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per example: conv_id, example, text, and the trainable characters [loss_start, loss_end).

    The text of an example grows with the turns before it, as a model sees
    them; a conversation is gathered by its id once and expanded in place.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    chats = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    marked = chats.select("conv_id", F.transform("turns", lambda t: F.struct(
        t.role.alias("role"), F.concat(F.lit(START), escape_role(t.role), F.lit("\n")).alias("head"),
        escape(t.text).alias("text"))).alias("turns"))
    at = marked.select("conv_id", "turns", F.posexplode("turns").alias("at", "reply")).where(
        (F.col("reply.role") == trained_role) | (F.col("at") == F.size("turns") - 1))
    context = F.concat(F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("at")), lambda t: F.concat(t.head, t.text, F.lit(END))), ""),
        F.col("reply.head"))
    trained = F.when(F.col("reply.role") == trained_role, F.length("reply.text")).otherwise(0)
    return at.select("conv_id", F.col("at").alias("example"), context.alias("context"), "reply.text",
                     trained.alias("trained")).select(
        "conv_id", "example", F.concat("context", "text", F.lit(END)).alias("text"),
        F.length("context").alias("loss_start"), (F.length("context") + F.col("trained")).alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its trainable text, both parsed from the examples."""
    trained = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    whole = examples.withColumn("trained", unescape(trained)).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))),
                                 lambda x: x.trained), "").alias("loss"))
    parts = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda p: p != "")
    turns = F.transform(parts, lambda p: F.concat(
        unescape_role(F.regexp_extract(p, r"^<\|im_start\|>([^\n]*)\n", 1)), F.lit("\n"),
        unescape(F.regexp_replace(p, r"^<\|im_start\|>[^\n]*\n", "")), F.lit("\n")))
    return whole.select(
        "conv_id", F.size(parts).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
