"""Training text from logs of chat events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash before every backslash and inside every ``<|`` and ``|>``,
    so that nothing in it reads as a mark of the template."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"(?<=<)(?=\|)|(?<=\|)(?=>)", r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that a log of events leaves standing.

    ``events`` has ``conv_id``, ``turn``, ``message`` (tells apart messages of one turn),
    ``seq`` (order in time), ``kind``, ``role`` and ``text``. By ``kind``, ``delta`` adds text
    to its message, ``edit`` replaces the text so far, and ``regenerate`` also drops all later
    turns so far; any other kind or null starts a message, as ``edit`` does. Returns
    ``conv_id``, ``turn``, ``message``, ``role`` (the last one given) and ``text``. Null texts
    are empty, a null turn comes last, and deltas without a start make a message too.
    """
    keys = ["conv_id", "turn", "message"]
    again = F.when(F.col("kind") == "regenerate", F.col("seq"))
    dropped = (events.where("kind = 'regenerate'").groupBy("conv_id", "turn").agg(F.max(again).alias("at"))
               .withColumnsRenamed({"conv_id": "c", "turn": "t"}))
    cut = (events.select("conv_id", "turn").distinct()
           .join(dropped, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("t") < F.coalesce("turn", F.lit((1 << 63) - 1))))
           .groupBy("conv_id", "turn").agg(F.max("at").alias("at")).withColumnsRenamed({"conv_id": "c", "turn": "t"}))
    live = (events.join(cut, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("turn").eqNullSafe(F.col("t")), "left")
            .where("at is null or seq > at").drop("c", "t", "at"))
    parts = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    folded = F.aggregate("parts", F.lit(""), lambda text, e: F.when(e["kind"] == "delta", F.concat(text, e["text"])).otherwise(e["text"]))
    return (live.groupBy(*keys).agg(parts.alias("parts"), F.max_by("role", "seq").alias("role"))
            .select(*keys, "role", folded.alias("text")))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conv_id`` and ``segments``, an array of ``text``
    and ``loss``. The joined segments are the text; the loss covers the messages of the role
    ``learn_from`` without the marks around them. Messages stand by turn, then by role and
    text; a null role is empty."""
    role = F.coalesce("role", F.lit(""))
    marked = messages.select("conv_id", F.struct(
        F.col("turn").isNull().alias("last"), "turn", role.alias("role"), "text", F.array(
            F.struct(F.concat(F.lit("<|"), escaped(role), F.lit("|>\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(F.col("text")).alias("text"), (role == learn_from).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))).alias("segments")).alias("turn"))
    turns = F.array_sort(F.collect_list("turn"))
    return marked.groupBy("conv_id").agg(F.flatten(F.transform(turns, lambda t: t["segments"])).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed(text: Column) -> Column:
    """The turns of a formatted text, an array of ``role`` and ``text``."""
    blocks = F.split(text, r"<\|end\|>\n")
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.struct(
        unescaped(F.regexp_extract(b, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescaped(F.regexp_replace(b, r"(?s)^<\|.*?\|>\n", "")).alias("text")))


def learned(segments: Column) -> Column:
    """All text that the loss covers, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
