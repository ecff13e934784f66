"""Chat logs folded into final conversations and rendered as training text.

A log holds one row per event: ``conv_id``, ``seq`` (its place in the conversation's log),
``message`` (the place of the message it belongs to), ``kind``, ``role`` and ``text``.

* ``delta`` adds its text to the message.
* ``edit`` replaces the message so far by its text.
* ``regenerate`` starts the message anew. Later messages answered the old one, so what they
  had received by then is abandoned.

A message is rendered as ``<|start|>role<|message|>text<|end|>``. Strings that steer a model, of
this template or of other common ones, get a backslash after their first character where they
stand inside a role or text; ``unescaped`` takes it out again, so every text can be read back.

The result is one row per conversation: its ``segments`` in order, each with a flag that says
whether a model is trained on it. Only texts of assistants are; markers and roles are not.

Events are first folded by message, so a conversation with a large share of all events is
spread over tasks; only its final messages meet in one row.

NULL texts and roles count as empty, events without ``seq`` come first in their message, and an
event delivered twice counts once. A message left without events is gone, one whose events are
empty stays as an empty message. An empty log gives an empty result; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Control strings of common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
FIRST = -(1 << 63)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def final_messages(log: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) of every message that the log leaves standing."""
    events = log.select(
        "conv_id", "message", "kind", F.coalesce("seq", F.lit(FIRST)).alias("seq"),
        "role", F.coalesce("text", F.lit("")).alias("text"))
    regenerated = F.when(F.col("kind") == "regenerate", F.col("seq"))
    replaced = F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))
    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(F.struct("seq", "kind", "role", "text"))).alias("events"),
        F.max(replaced).alias("replaced"), F.max(regenerated).alias("regenerated"))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.greatest("replaced", F.max("regenerated").over(earlier)), F.lit(FIRST))
    standing = folded.withColumn("begin", begin).select(
        "conv_id", "message", F.filter("events", lambda e: e["seq"] >= F.col("begin")).alias("events"))
    roles = F.filter(F.col("events")["role"], lambda r: r.isNotNull())
    return standing.where(F.size("events") > 0).select(
        "conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.col("events")["text"], "").alias("text"))


def format_chats(log: DataFrame) -> DataFrame:
    """(conv_id, segments): each conversation's training text in (text, trained) segments."""
    def segment(text: Column, trained: Column | None = None) -> Column:
        return F.struct(text.alias("text"), (F.lit(False) if trained is None else trained).alias("trained"))

    parts = F.array(
        segment(F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE))),
        segment(escaped(F.col("text")), F.col("role") == "assistant"),
        segment(F.lit(END)))
    return final_messages(log).select("conv_id", "message", parts.alias("parts")).groupBy("conv_id").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("message", "parts")))["parts"]).alias("segments"))


def training_text(segments: str = "segments") -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.col(segments)["text"], "")


def trained_text(segments: str = "segments") -> Column:
    """What a model is trained on, as the assistants wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The (role, text) turns that a conversation's training text was made from."""
    def turn(part: Column) -> Column:
        fields = F.split(part, r"<\|(?:message|end)\|>")
        return F.struct(unescaped(fields[0]).alias("role"), unescaped(fields[1]).alias("text"))

    return F.transform(F.filter(F.split(text, r"<\|start\|>"), lambda part: part != ""), turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation: turns, trained characters and digests of both, read from ``segments``."""
    read = chats.select("conv_id", training_text().alias("formatted"), trained_text().alias("loss")).withColumn(
        "turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
