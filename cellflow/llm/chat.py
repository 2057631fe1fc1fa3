"""Chat formatting for training on every reply.

A conversation becomes one example per assistant turn: all turns before it as
context, then that reply, which alone is under the loss mask.  Turns after the
last reply (or a conversation without any) come out in one more example with
nothing under the mask, so no turn is lost.

A turn is written ``<|role|>\\ntext<|end|>\\n``.  Control strings of this and other
common templates are broken up inside roles and texts by a backslash after their
first character, and backslashes are doubled, so ``unescape`` restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may follow the first character of a control string.
_CONTROL = r"(?=\||>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"
END = "<|end|>\n"
TURN = r"(?s)<\|(.*?)\|>\n(.*?)<\|end\|>\n"


def escape(text: Column) -> Column:
    """Break up all control strings; null is an empty text."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[|])" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[|])\\" + _CONTROL, "$1"), F.lit("\\\\"), F.lit("\\"))


def expand_replies(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                   text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One formatted example per reply.

    Returns ``conversation, example`` (from 0), ``formatted``, ``loss_start`` and
    ``loss_length`` (characters of ``formatted`` under the mask; from 0) and
    ``last``, set on the example that holds every turn.

    Turns are ordered by ``order``, null first; ties by role and then text, and
    repeated rows stay.  A null role or text is empty.  Other columns are ignored.
    """
    rows = turns.select(F.col(conversation).alias("key"), F.struct(
        F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
        .alias("turn"))
    ordered = rows.groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = ordered.select(
        "key", F.transform("turns", lambda t: t["role"] == trained_role).alias("trained"),
        F.transform("turns", lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n"))).alias("heads"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts"))
    places = F.sequence(F.lit(1), F.size("texts"))
    # An example ends at each reply, and at the last turn.
    ends = F.filter(places, lambda n: F.element_at("trained", n) | (n == F.size("texts")))
    each = written.select("key", "trained", "heads", "texts", F.posexplode(ends).alias("example", "end"))
    reply = F.element_at("texts", F.col("end"))
    context = F.array_join(F.zip_with(F.slice("heads", F.lit(1), F.col("end") - 1), F.slice("texts", F.lit(1), F.col("end") - 1),
                                      lambda h, t: F.concat(h, t, F.lit(END))), "")
    before = F.concat(context, F.element_at("heads", F.col("end")))
    return each.select("key", "example", "end", before.alias("before"), reply.alias("reply"),
                       F.element_at("trained", F.col("end")).alias("trains"), F.size("texts").alias("turns")).select(
        F.col("key").alias(conversation), "example", F.concat("before", "reply", F.lit(END)).alias("formatted"),
        F.length("before").alias("loss_start"), F.when(F.col("trains"), F.length("reply")).otherwise(0).alias("loss_length"),
        (F.col("end") == F.col("turns")).alias("last"))


def read_turns(formatted: Column) -> Column:
    """The turns of an example, as an array of ``role, text``."""
    return F.zip_with(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)),
                      F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)),
                      lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted examples back: digests of all turns and of all text under the mask, per conversation."""
    masked = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    parts = examples.select(
        F.col(conversation).alias("key"), "example", F.length("formatted").cast("long").alias("chars"),
        F.when(F.col("loss_length") > 0, unescape(masked)).otherwise("").alias("loss"),
        F.when(F.col("last"), F.col("formatted")).alias("whole"))
    joined = parts.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
                                      F.max("whole").alias("whole"), F.sum("chars").alias("formatted_chars"))
    read = joined.select("key", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                         F.array_join(F.transform("losses", lambda x: x["loss"]), "").alias("loss"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("key").alias(conversation), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text.cast("binary"), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
