"""Document quality from voting rules, weighed by expectation-maximisation.

No single rule decides.  Each rule looks at one property of a text and votes good
or bad, or abstains where the property tells nothing.  How often rules agree over
the whole corpus shows how reliable each is: expectation-maximisation estimates,
without labels, how a good and a bad document make each rule vote.  A document is
kept if its votes make "good" the likelier of the two.

Rules see whole texts.  The corpus enters the estimate as counts of vote patterns,
at most three to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.llm.words import BLANKS, Words, byte_counts, byte_table, scramble, text_slices, window_hashes
from cellflow.session import stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
          "n_shouts", "n_digits", "n_same_neighbours", "n_distinct_words")
GOOD, BAD, ABSTAIN = 1, 0, 2
#: How often a rule votes bad on a good document, before any evidence.
FALSE_ALARMS = 0.01
#: How often a rule votes bad on a document with its own defect, where it votes.
SIGHT = 0.95


def _share(top: str, bottom: str) -> Column:
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def rules() -> dict[str, tuple[Column, float, float]]:
    """name: (property, good up to, bad from); between the two the rule abstains."""
    letters = F.col("n_upper") + F.col("n_lower")
    return {
        "repeated_passages": (_share("n_repeat_words", "n_words"), 0.05, 0.2),
        "symbols": (_share("n_symbols", "n_words"), 0.02, 0.1),
        "repeated_lines": (_share("n_dup_lines", "n_lines"), 0.05, 0.3),
        "capitals": (F.col("n_upper") / F.greatest(letters, F.lit(1)), 0.15, 0.4),
        "exclamation": (_share("n_shouts", "n_words"), 0.02, 0.1),
        "digits": (_share("n_digits", "word_chars"), 0.1, 0.3),
        "stuttering": (_share("n_same_neighbours", "n_words"), 0.03, 0.15),
        "word_length": (F.abs(_share("word_chars", "n_words") - 5.5), 2.5, 5.0),
        "vocabulary": (1 - _share("n_distinct_words", "n_words") - F.log10(F.col("n_words") + 1) / 6, 0.2, 0.45),
    }


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exact counts over each whole text, all 0 for null or empty ones; one row per input row.

    ``n_repeat_words`` counts the words inside five-word windows that occur twice
    or more in the text; ``n_dup_lines`` the lines with words that equal an
    earlier line.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_measure, schema)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    visible = np.ones(256, np.uint8)
    visible[list(BLANKS)] = 0
    visible[0x80:0xC0] = 0  # later bytes of a character
    upper, lower = byte_table(bytes(range(65, 91))), byte_table(bytes(range(97, 123)))
    for part in text_slices(batches):
        texts = pc.fill_null(part.column("text"), "")
        words = Words(texts)
        same = words.stutters()
        lines, repeated = _lines(texts)
        distinct = np.unique(words.row * max(1, len(words.distinct)) + words.code) // max(1, len(words.distinct))
        columns = {
            "n_words": words.count, "word_chars": byte_counts(texts, visible),
            "n_symbols": byte_counts(texts, byte_table(SYMBOLS)), "n_dup_lines": repeated,
            "n_repeat_words": _repeat_words(words), "n_lines": lines,
            "n_upper": byte_counts(texts, upper), "n_lower": byte_counts(texts, lower),
            "n_shouts": byte_counts(texts, byte_table(b"!")), "n_digits": byte_counts(texts, byte_table(b"0123456789")),
            "n_same_neighbours": np.bincount(words.row[same], minlength=len(texts)),
            "n_distinct_words": np.bincount(distinct, minlength=len(texts))}
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), *(pa.array(columns[c], pa.int64()) for c in COUNTS)], ["id", *COUNTS])


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with words per text, and how many of them equal an earlier one."""
    split = pc.split_pattern(texts, "\n")
    flat, row = split.flatten(), pc.list_parent_indices(split)
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0)
    code = flat.filter(full).dictionary_encode()
    row = row.filter(full).to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(1, len(code.dictionary))
    first = np.unique(row * width + code.indices.to_numpy(zero_copy_only=False)) // width
    total = np.bincount(row, minlength=len(texts))
    return total, total - np.bincount(first, minlength=len(texts))


def _repeat_words(words: Words) -> np.ndarray:
    n = len(words.code) - WINDOW + 1
    if n <= 0:
        return np.zeros(words.rows, np.int64)
    hashes = window_hashes(scramble(words.code.astype(np.uint64) + np.uint64(1)), WINDOW)
    inside = np.flatnonzero(words.row[:n] == words.row[WINDOW - 1:])
    # The row takes part in the hash, so only windows of one text can be equal.
    key = scramble(hashes[inside] ^ scramble(words.row[inside].astype(np.uint64) + np.uint64(7)))
    order = np.argsort(key)
    equal = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(inside), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    change = np.zeros(len(words.code) + 1, np.int64)
    change[inside[twice]] += 1
    np.subtract.at(change, inside[twice] + WINDOW, 1)
    return np.bincount(words.row[np.cumsum(change[:-1]) > 0], minlength=words.rows)


def estimate_votes(patterns: np.ndarray, weight: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the qualities and ``[rule, vote, quality]`` probabilities, by expectation-maximisation.

    ``patterns`` holds a row of votes for each distinct pattern, ``weight`` its
    number of documents.  Quality 0 is good; quality ``r + 1`` has the defect that
    rule ``r`` looks for, and that rule sees it ``SIGHT`` of the time.  The other
    rules' votes on such documents, and the false alarms of all rules on good
    ones, are estimated.  Abstaining says nothing.  A rule that fires alone no
    oftener than its false alarms explain is taken to err.
    """
    n_rules, total = patterns.shape[1], weight.sum()
    votes = np.stack([patterns == v for v in (BAD, GOOD)], axis=2).astype(float)
    usual = np.array([FALSE_ALARMS, 1 - FALSE_ALARMS])
    prior = np.tile(usual[None, :, None], (n_rules, 1, n_rules + 1)) * 1e-3 * total
    prior[:, :, 0] *= 100
    own = np.arange(n_rules)
    chance = prior / prior.sum(axis=1, keepdims=True)
    share = np.r_[0.9, np.full(n_rules, 0.1 / n_rules)]
    for _ in range(rounds):
        chance[own, :, own + 1] = SIGHT, 1 - SIGHT
        odds = np.log(share) + np.einsum("prv,rvq->pq", votes, np.log(chance))
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        sides = odds / odds.sum(axis=1, keepdims=True) * weight[:, None]
        before, share = share, (sides.sum(axis=0) + 1e-4 * total) / (total * (1 + 1e-4 * (n_rules + 1)))
        if np.abs(share - before).max() < 1e-9:
            break
        chance = np.einsum("prv,pq->rvq", votes, sides) + prior
        chance /= chance.sum(axis=1, keepdims=True)
    return share, chance


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text, let the rules vote and add ``p_good``, the posterior probability of good quality.

    One row per input row: the id, all counts, one vote per rule (``vote_<rule>``:
    1 good, 0 bad, 2 abstains) and ``p_good``.  Texts without words abstain
    everywhere.  Other columns are ignored.
    """
    counts = measure(docs, id_col, text_col)
    silent = F.col("n_words") == 0
    votes = {f"vote_{name}": F.when(silent, ABSTAIN).when(value <= low, GOOD).when(value >= high, BAD)
             .otherwise(ABSTAIN) for name, (value, low, high) in rules().items()}
    voted = stored(counts.withColumns(votes), "quality-votes")
    patterns = voted.groupBy(*votes).agg(F.count(F.lit(1)).alias("n")).orderBy(*votes).collect()
    if not patterns:
        return voted.withColumn("p_good", F.lit(0.0)).withColumnRenamed("id", id_col)
    table = np.array([tuple(r) for r in patterns], np.int64)
    share, chance = estimate_votes(table[:, :-1], table[:, -1].astype(float))
    likelihood = []
    for quality in range(len(share)):
        log = F.lit(math.log(share[quality]))
        for vote, rule in zip(votes, chance):
            bad, good = np.log(rule[:, quality]).tolist()
            log = log + F.when(F.col(vote) == BAD, bad).when(F.col(vote) == GOOD, good).otherwise(0.0)
        likelihood.append(F.exp(log))
    every = likelihood[0]
    for more in likelihood[1:]:
        every = every + more
    return voted.withColumn("p_good", likelihood[0] / every).withColumnRenamed("id", id_col)
