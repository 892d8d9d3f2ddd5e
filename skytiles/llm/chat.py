"""Chat formatting: every assistant turn becomes a training example with all turns before it as context.

A turn is written as START, its role, MIDDLE, its text and END.  Where a text
holds one of these marks, a backslash goes in after its first character, and
one more if there are some already; reading takes one out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<s>", "<m>", "</s>"
TRAINED_ROLE = "assistant"
_REST_OF_MARK = r"(s>|m>|/s>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"<(\\*){_REST_OF_MARK}", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*){_REST_OF_MARK}", "<$1$2")


def format_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per example: id, example (its last turn's place, from 1), text, loss_start and loss_chars.

    Only the loss_chars characters from loss_start on (from 0), the reply, are
    to be trained.  Turns after the last reply, or a conversation without one,
    make one more example with nothing to train, so no turn is lost.  A null
    text or role is empty.  Equal turn numbers are ordered by role and text.
    """
    body = escaped(F.col(text_col))
    written = F.concat(F.lit(START), escaped(F.col(role_col)), F.lit(MIDDLE), body, F.lit(END))
    rows = turns.select(
        F.col(id_col).alias("conv"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            written.alias("written"),
            F.length(body).alias("chars"),
        ).alias("turn"),
    )
    conversations = rows.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    last = F.col("turns")[F.col("example") - 1]
    trained = last["role"] == TRAINED_ROLE
    examples = conversations.select("conv", "turns", F.explode(F.sequence(F.lit(1), F.size("turns"))).alias("example")).where(trained | (F.col("example") == F.size("turns")))
    examples = examples.select("conv", "example", F.array_join(F.slice("turns.written", F.lit(1), F.col("example")), "").alias("text"), F.when(trained, last["chars"]).otherwise(0).alias("loss_chars"))
    start = F.length("text") - F.length(F.lit(END)) - F.col("loss_chars")
    return examples.select(F.col("conv").alias(id_col), "example", "text", start.alias("loss_start"), "loss_chars")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    parts = F.split(text, END, -1)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substring_index(F.substr(p, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
            unescaped(F.substring_index(p, MIDDLE, -1)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up per conversation what the examples say: their turns, and the text to be trained."""
    examples = format_examples(turns)
    reply = unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    found = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies.reply", "")
    return found.withColumn("turns", read_turns(F.col("longest"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
