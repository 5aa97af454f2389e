"""Chat training examples: one per assistant turn, with all turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Break up every ``<|`` in a text, so that only the template can hold one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_examples(conversations: DataFrame) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` to one training example per assistant turn.

    Returns ``conv_id, example, formatted, loss_start, loss_length``: ``formatted``
    is ``<|turn|>role<|text|>text<|end|>`` for every turn up to the answer, and
    only the characters from ``loss_start`` (0-based code points) are trained on.
    Turns after the last answer form one more example without trained text, so
    nothing of a conversation is lost.

    Turns are ordered by ``turn``, then role and text; a NULL turn comes first,
    a NULL role or text is empty, and repeated rows are repeated turns.  Only
    the role ``assistant`` is trained on.  Other columns are ignored; an empty
    table gives no rows.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    written = turns.select("conv_id", F.transform("turns", lambda turn: F.struct(
        (turn["role"] == "assistant").alias("answer"),
        F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)).alias("head"),
        escape(turn["text"]).alias("body"))).alias("turns"))
    examples = written.select("conv_id", "turns", F.posexplode("turns").alias("example", "last")) \
        .where(F.col("last.answer") | (F.col("example") == F.size("turns") - 1))
    context = F.concat(
        F.array_join(F.transform(F.slice("turns", 1, F.col("example")),
                                 lambda turn: F.concat(turn["head"], turn["body"], F.lit(END))), ""),
        F.col("last.head"))
    return examples.withColumn("context", context).select(
        "conv_id", "example", F.concat("context", "last.body", F.lit(END)).alias("formatted"),
        F.char_length("context").alias("loss_start"),
        F.when(F.col("last.answer"), F.char_length("last.body")).otherwise(0).alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of ``role, text``."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.size(F.split(formatted, r"<\|turn\|>")) - 1)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, END, 1), TEXT, -1)).alias("text")))


def read_loss(example: DataFrame) -> Column:
    """The text of an example that is trained on."""
    return unescape(F.substr(example["formatted"], example["loss_start"] + 1, example["loss_length"]))


def read_conversations(examples: DataFrame) -> DataFrame:
    """Rebuild conversations from their examples: ``conv_id, turns, loss_text, formatted_chars``."""
    return examples.withColumn("loss", read_loss(examples)).groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
        F.sum(F.char_length("formatted")).alias("formatted_chars")) \
        .select("conv_id", read_turns(F.col("longest")).alias("turns"),
                F.array_join(F.col("losses.loss"), "").alias("loss_text"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the examples back, and fingerprint turns and trained text."""
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read_conversations(format_examples(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
