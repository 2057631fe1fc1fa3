"""Mix sources to target weights by balanced sampling (the cube method).

Every source gets a share of all words by its weight, at most ``most`` times its
own size; what a full source can't take is shared out again among the others.
A document is then taken ``target / size of its source`` times on average: the
whole part for certain, the rest with that probability.

Drawing documents one by one would miss the targets by chance.  The cube method
instead moves the probabilities of three documents at a time along the one
direction that changes neither the expected number of documents nor the
expected number of words, until one of them is decided.  Long documents are
decided first and the shortest few are held back.  Groups are dealt out by a hash
of the document, so a source of any size is worked on by many tasks, and their
undecided rests meet in fewer groups.  The last long documents of a source are
then drawn, the short ones held back make up for the words that this adds or
lacks, and of the last dozen those are taken that come closest to the target.
"""

from __future__ import annotations

import math
import random
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.operators.ordering import with_position
from cellflow.session import stored

DOCS_PER_GROUP = 2_000
FAN_IN = 100
#: A group holds back its shortest documents: so many, and so many times the words of its longest.
HELD_BACK, HELD_WORDS = 12, 4
_EPS = 1e-9
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)``; weights repeat over the sources in code-point order, null last.

    ``sizes`` has ``source`` and ``size``.  Targets sum to the total size.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(totals, [F.col("source").isNull(), F.col("source")], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight.cast("double")), "source-sizes")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:  # sources that would pass their limit are full; the others share the rest
        full = F.col("weight") * F.lit(per_weight) >= F.col("source_size") * F.lit(float(most))
        held, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("source_size") * F.lit(float(most))).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        share = (total - held) / open_weight if open_weight else per_weight
        if share <= per_weight:
            break
        per_weight = share
    target = F.least(F.col("weight") * F.lit(per_weight), F.col("source_size") * F.lit(float(most)))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document is taken; one row per input row.

    Returns ``id_col, size`` (words), ``source_size, target`` (of its source) and
    ``copies``.  The same rows and seed give the same result on any cluster.
    Null texts have size 0 and, like all documents without words, no copies.  A
    null source is a source; equal rows are drawn one by one.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights, most), "source-targets")
    counts = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    known = targets.alias("t").join(counts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source"))) \
        .select("t.*", F.ceil(F.col("n") / DOCS_PER_GROUP).cast("long").alias("groups"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + F.lit(_EPS))
    rows = sizes.alias("s").join(known.alias("k"), F.col("s.source").eqNullSafe(F.col("k.source"))).select(
        "s.id", "s.source", "s.size", "k.source_size", "k.target", "k.groups", whole.cast("long").alias("whole"),
        F.greatest(ratio - whole, F.lit(0.0)).alias("chance"))
    settled = (F.col("size") == 0) | (F.col("chance") < _EPS)
    copies = F.when(F.col("size") == 0, F.lit(0)).otherwise(F.col("whole") + F.col("chance").cast("long"))
    names = ["id", "size", "source_size", "target"]
    done = [rows.where(settled).select(*names, copies.alias("copies"))]
    left = rows.where(~settled).select(
        *names, "source", "whole", "chance", F.col("chance").alias("drawn"), "groups",
        F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.col("groups")).alias("part"))
    while True:
        key = ["source", "part"]
        order = [F.desc("size"), F.xxhash64("id", F.lit(seed)), F.col("id"), F.col("drawn")]
        flown = stored(left.repartition(*key).sortWithinPartitions(*key, *order)
                       .mapInArrow(_flight(seed), left.schema), "sampling-flight")
        decided = F.col("drawn").isin(0.0, 1.0)
        done.append(flown.where(decided).select(*names, (F.col("whole") + F.col("drawn").cast("long")).alias("copies")))
        left = flown.where(~decided).withColumn("groups", F.ceil(F.col("groups") / FAN_IN).cast("long")) \
            .withColumn("part", F.floor(F.col("part") / FAN_IN).cast("long"))
        if left.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(F.col("id").alias(id_col), "size", "source_size", "target", F.col("copies").cast("long"))


def _flight(seed: int):
    """Decide the documents of each group but for the last few; of a source's only group, all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, schema = None, None, None
        for batch in batches:
            schema = batch.schema
            out = []
            for row in batch.to_pylist():
                key = (row["source"], row["part"], row["groups"])
                if key != current:
                    out += group.end() if group else []
                    current, group = key, Group(random.Random(f"{seed} {key}"), last=row["groups"] == 1)
                out += group.add(row)
            yield pa.RecordBatch.from_pylist(out, schema)
        if group:
            yield pa.RecordBatch.from_pylist(group.end(), schema)
    return run


class Group:
    """The flight over one group, fed longest document first; it holds few documents at a time."""

    def __init__(self, rng: random.Random, last: bool):
        self.rng, self.last = rng, last
        self.active: list[dict] = []
        self.waiting: deque[dict] = deque()
        self.words = self.longest = 0

    def add(self, row: dict) -> list[dict]:
        """Take one more document; returns those that this decides."""
        self.longest = max(self.longest, row["size"])
        self.waiting.append(row)
        self.words += row["size"]
        done = []
        while len(self.waiting) > HELD_BACK and self.words - self.waiting[0]["size"] >= HELD_WORDS * self.longest:
            first = self.waiting.popleft()
            self.words -= first["size"]
            self.active.append(first)
            done += self.move()
        return done

    def move(self) -> list[dict]:
        if len(self.active) < 3:
            return []
        step(self.active, self.rng)
        done = [r for r in self.active if r["drawn"] in (0.0, 1.0)]
        self.active = [r for r in self.active if r["drawn"] not in (0.0, 1.0)]
        return done

    def end(self) -> list[dict]:
        rest = [*self.active, *self.waiting]
        if self.last:
            self.settle()
        return rest

    def settle(self) -> None:
        """Decide all that is left, ever shorter documents making up for the draw of longer ones."""
        rest = list(self.waiting)
        while True:
            shift = 0.0
            spare = sum(r["drawn"] * r["size"] for r in rest)
            room = sum(r["size"] for r in rest) - spare
            for r in self.active:
                drawn = float(self.rng.random() < r["drawn"])
                # A draw that the shorter documents can't make up for is turned round, if that helps.
                options = {x: shift + (r["drawn"] - x) * r["size"] for x in (drawn, 1 - drawn)}
                drawn = min(options, key=lambda x: max(options[x] - room, -options[x] - spare, 0))
                shift, r["drawn"] = options[drawn], drawn
            self.active = []
            balance(rest, shift)
            if len(rest) <= HELD_BACK:
                break
            words = np.cumsum([r["size"] for r in reversed(rest)])
            held = max(HELD_BACK, int(np.searchsorted(words, HELD_WORDS * rest[0]["size"])) + 1)
            flying, rest = (rest[:-held], rest[-held:]) if held < len(rest) else (rest[:1], rest[1:])
            for r in flying:
                if r["drawn"] not in (0.0, 1.0):
                    self.active.append(r)
                    self.move()
        land(rest)


def balance(rows: list[dict], words: float) -> None:
    """Raise or lower all probabilities so that the expected words change by ``words``, as far as they can."""
    expected = sum(r["drawn"] * r["size"] for r in rows)
    room = sum(r["size"] for r in rows) - expected
    for r in rows:
        if words > 0:
            r["drawn"] += (1 - r["drawn"]) * min(1.0, words / room if room else 0.0)
        elif words < 0:
            r["drawn"] *= 1 - min(1.0, -words / expected if expected else 0.0)


def step(rows: list[dict], rng: random.Random) -> None:
    """Move three probabilities so that their sum and their expected words stay, and at least one is 0 or 1."""
    a, b, c = (r["size"] for r in rows)
    direction = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
    up, down = math.inf, math.inf
    for r, d in zip(rows, direction):
        if d:
            to_one, to_zero = (1 - r["drawn"]) / abs(d), r["drawn"] / abs(d)
            up, down = (min(up, to_one), min(down, to_zero)) if d > 0 else (min(up, to_zero), min(down, to_one))
    # The chances make the expected move zero, so every document keeps its probability.
    move = up if rng.random() * (up + down) < down else -down
    for r, d in zip(rows, direction):
        value = r["drawn"] + move * d
        r["drawn"] = 0.0 if value < _EPS else 1.0 if value > 1 - _EPS else value


def land(rows: list[dict]) -> list[dict]:
    """Settle a source's last documents as close to their expected words as any choice of them can be."""
    if rows:
        sizes = np.array([r["size"] for r in rows])
        choices = np.arange(1 << len(rows))[:, None] >> np.arange(len(rows)) & 1
        drawn = np.array([r["drawn"] for r in rows])
        # Among choices with the same words, the number of documents decides.
        miss = np.abs(choices @ sizes - drawn @ sizes) + 1e-3 * np.abs(choices.sum(axis=1) - drawn.sum())
        for r, taken in zip(rows, choices[np.argmin(miss)]):
            r["drawn"] = float(taken)
    return rows


def mixed_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns kept.

    Rows are told apart by a number of their own, so ids don't matter.  The numbers
    follow the order in which Spark reads the rows, and so does the choice.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "numbered-documents")
    plain = rows.select("key", F.col(f"row.`{text_col}`").alias("text"), F.col(f"row.`{source_col}`").alias("source"))
    taken = mix_sources(plain, id_col="key", text_col="text", source_col="source", **options).where("copies > 0")
    return rows.join(taken.select("key", "copies").hint("merge"), "key") \
        .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
