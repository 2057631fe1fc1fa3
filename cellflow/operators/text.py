"""Tokenising and counting words in lines of text.

Everything is native column expressions: ``explode(split(...))`` keeps the
work in generated code, and the word count is a hash aggregate with
map-side combining, so a very common word is counted on every executor
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.text import col_of, space_tokens, trim_control

# Punctuation removed from the end of a word (one character), then from its start (one character).
TRAILING_MARKS = ",.!:”;)"
LEADING_MARKS = "“("


def _char_class(chars: str) -> str:
    return "[" + "".join("\\" + ch if ch in "\\^]-[" else ch for ch in chars) + "]"


def tokens(df: DataFrame, line: str, keep: Sequence[str] = (), pos_alias: str = "token_no",
           token_alias: str = "token") -> DataFrame:
    """One row per single-space token with its 1-based position in the line."""
    return df.select(*keep, F.posexplode(space_tokens(line)).alias("_pos", token_alias)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(pos_alias), token_alias
    )


def normalize_word(c) -> Column:
    """Trim (characters up to U+0020), lower-case, strip one trailing then one leading mark."""
    w = F.lower(trim_control(col_of(c)))
    w = F.regexp_replace(w, _char_class(TRAILING_MARKS) + "\\z", "")
    return F.regexp_replace(w, "^" + _char_class(LEADING_MARKS), "")


def words(df: DataFrame, line: str) -> DataFrame:
    """Normalised words of every line; pieces empty after trimming are dropped."""
    pieces = df.select(F.explode(F.split(F.col(line), " ", -1)).alias("_p"))
    trimmed = pieces.select(F.lower(trim_control("_p")).alias("_w")).where(F.col("_w") != "")
    w = F.regexp_replace(F.col("_w"), _char_class(TRAILING_MARKS) + "\\z", "")
    w = F.regexp_replace(w, "^" + _char_class(LEADING_MARKS), "")
    return trimmed.select(w.alias("word"))


def word_count(df: DataFrame, line: str) -> DataFrame:
    """``(word, count)`` over all lines after normalisation; the empty word is counted."""
    return words(df, line).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def token_count(df: DataFrame, line: str, keys: Sequence[str] = ()) -> DataFrame:
    """Raw single-space tokens counted per ``keys`` (no trimming or case change)."""
    return (
        df.select(*keys, F.explode(space_tokens(line)).alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def contains_text(df: DataFrame, line: str, text: str) -> DataFrame:
    """Lines containing ``text`` exactly as written (case-sensitive)."""
    return df.where(F.col(line).contains(text))
