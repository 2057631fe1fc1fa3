"""Remove passages of lines that repeat across a corpus, found by content-defined chunks.

Neighbouring lines are hashed and counted as pairs over all documents, blank lines
left out.  A pair that occurs once can't lie inside a repeated passage, so it ends a
run of repeated lines, and so does a pair that is rarer than the one beside it: there
a passage meets lines that repeat less often.  Within a run a rolling hash over the
hashes of the last lines chooses further chunk boundaries.  They depend on the lines
alone and not on their place, so a passage gets the same chunks wherever it was
inserted.  Chunks with equal hashes are grouped; all but the first occurrence are
removed once their bytes have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.session import stored

#: A boundary follows one line in so many, on average.
MEAN_LINES = 6
#: Longer chunks are cut here, so that no chunk outgrows a task.
MOST_LINES = 512
#: Words in a run, the unit in which whole documents are compared.
RUN = 5
WORD = r"[^\x20\x09-\x0D]+"


def drop_repeated_chunks(docs: DataFrame, min_lines: int = 2, min_words: int = 50, keep_copies: float | None = None,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every repeated chunk but its first occurrence (smallest id, then place).

    A stretch of adjacent repeated chunks goes if it has at least ``min_lines``
    lines with words, or at least ``min_words`` words.  With ``keep_copies``, a document stays as it is if what stays
    of a single other document is at least so similar to it (runs of five words in
    both, as a share of those in either, estimated from word counts): it is a copy
    of that document rather than one with common passages.

    All columns are kept; ``text_col`` is the remaining text (null stays null),
    and ``removed_lines``, a list of ``start, end`` line numbers from 0, end
    excluded, is added last (replacing a column of that name).  Rows equal in id
    and text are treated as one document, and each of them is returned.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = packed.withColumn("mark", F.xxhash64("text"))
    chunks = _repeated_chunks(keyed.select("id", "mark", "text"), min_lines, min_words)
    per_doc = chunks.groupBy("id", "mark").agg(F.sort_array(F.collect_list(
        F.struct("start", "end", "chunk", "first", "words"))).alias("chunks"))
    found = stored(
        keyed.alias("d").join(per_doc.alias("c").hint("merge"), F.col("d.id").eqNullSafe(F.col("c.id"))
                              & (F.col("d.mark") == F.col("c.mark")), "left")
        .select("d.row", "d.id", "d.mark", "c.chunks"), "documents-with-chunks")

    text = F.col("row").getField(text_col)
    pieces = found.where("chunks is not null").select(F.split(text, "\n").alias("lines"), F.explode("chunks").alias("c")) \
        .select("c.chunk", F.array_join(F.filter(
            F.slice("lines", F.col("c.start") + 1, F.col("c.end") - F.col("c.start")), lambda x: x.rlike(WORD)), "\n")
                .alias("bytes"))
    # Equal hashes of different bytes: such a chunk isn't removed anywhere.
    unequal = stored(pieces.distinct().groupBy("chunk").agg(F.count(F.lit(1)).alias("texts"))
                     .where("texts > 1").select("chunk"), "unequal-chunks")
    spared = chunks.join(unequal, "chunk").select("id", "mark", "chunk", F.lit(False).alias("copy"))
    if keep_copies is not None:
        spared = spared.unionByName(_copies(found, chunks, text_col, keep_copies), allowMissingColumns=True)
    spared = spared.groupBy("id", "mark").agg(F.collect_set("chunk").alias("spared"), F.max("copy").alias("copy"))

    checked = found.alias("d").join(spared.alias("s"), F.col("d.id").eqNullSafe(F.col("s.id"))
                                    & (F.col("d.mark") == F.col("s.mark")), "left").select("d.row", F.filter(
        F.coalesce("d.chunks", F.array().cast(found.schema["chunks"].dataType)),
        lambda c: ~c["first"] & ~F.coalesce("s.copy", F.lit(False)) & ~F.coalesce(F.array_contains(F.col("s.spared"), c["chunk"]), F.lit(False)))
        .alias("gone"))
    lines = F.split(text, "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.exists("gone", lambda c: (c["start"] <= i) & (i < c["end"]))), "\n")
    edited = checked.withColumn("left", F.when(F.size("gone") == 0, text).otherwise(kept))
    gone = F.transform("gone", lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end")))
    names = [c for c in docs.columns if c != "removed_lines"]
    return edited.select(*(F.col("left").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in names),
                         gone.alias("removed_lines"))


def _copies(found: DataFrame, chunks: DataFrame, text_col: str, similar: float) -> DataFrame:
    """``(id, mark, copy)`` of documents that resemble what stays of a single other document."""
    def runs(words: Column) -> Column:
        return F.greatest(words - (RUN - 1), F.lit(1))

    lost = F.aggregate("chunks", F.lit(0).cast("long"), lambda n, c: n + F.when(c["first"], 0).otherwise(c["words"]))
    sizes = stored(found.where("chunks is not null").select(
        F.struct("id", "mark").alias("doc"), F.regexp_count(F.col("row").getField(text_col), F.lit(WORD)).alias("words"),
        lost.alias("lost")).distinct(), "document-sizes")
    # Where the earlier text is another document's or doesn't go on, the runs across the edge aren't shared.
    doc = Window.partitionBy("id", "mark").orderBy("start")
    goes_on = F.coalesce((F.lag("end").over(doc) == F.col("start")) & (F.lag("home").over(doc) == F.col("home")), F.lit(False))
    shared = chunks.where("not first").withColumn("edge", F.when(goes_on, 0).otherwise(RUN - 1)) \
        .groupBy(F.struct("id", "mark").alias("doc"), "home").agg(F.greatest(F.sum(F.col("words") - F.col("edge")), F.lit(1)).alias("both"))
    near = stored(
        shared.alias("s").join(sizes.alias("d"), F.col("s.doc").eqNullSafe(F.col("d.doc")))
        .join(sizes.alias("h"), F.col("s.home").eqNullSafe(F.col("h.doc"))).where(~F.col("s.doc").eqNullSafe(F.col("s.home")))
        .where(F.col("both") >= similar * (runs(F.col("d.words")) + runs(F.col("h.words") - F.col("h.lost")) - F.col("both")))
        .select("s.doc", "s.home"), "copies")
    # A document that stays whole itself has more text than was counted here.
    return near.alias("n").join(near.select(F.col("doc").alias("whole")).distinct(), F.col("n.home").eqNullSafe(F.col("whole")), "left_anti") \
        .select("doc.id", "doc.mark", F.lit(True).alias("copy"))


def _line_pairs(docs: DataFrame, min_words: int) -> DataFrame:
    """Each line with words and the one before it (``back``, ``before``); lines of ``min_words`` words also alone."""
    told = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words"))),
        lambda x: x["words"] > 0)

    def pair(line: Column, back: Column) -> Column:
        return F.struct(line["at"].alias("at"), line["hash"].alias("hash"), line["words"].alias("words"),
                        back["at"].alias("back"), back["hash"].alias("before"), back["words"].alias("back_words"))

    none = F.lit(None).cast("struct<at: int, hash: bigint, words: int>")
    pairs = F.transform(F.slice("told", 2, F.greatest(F.size("told"), F.lit(1))), lambda x, i: pair(x, F.get("told", i)))
    alone = F.transform(F.filter("told", lambda x: x["words"] >= min_words), lambda x: pair(x, none))
    return docs.select("id", "mark", told.alias("told")).select("id", "mark", F.inline(F.concat(pairs, alone)))


def _repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines of repeated pairs; ``back`` is the line before and ``n`` the pair's count, or null if that pair is unique."""
    pairs = _line_pairs(docs, min_words)
    often = pairs.groupBy("before", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # The null-safe comparison has both sides shuffled anew, so Spark can split the rows of a very common pair.
    shared = pairs.alias("l").join(often.alias("o"), F.col("l.hash").eqNullSafe(F.col("o.hash"))
                                   & F.col("l.before").eqNullSafe(F.col("o.before"))).select("l.*", "o.n")
    ends = F.array(
        F.struct("at", "hash", "words", "back", F.when(F.col("back").isNotNull(), F.col("n")).alias("n")),
        F.struct(F.col("back").alias("at"), F.col("before").alias("hash"), F.col("back_words").alias("words"),
                 F.lit(None).cast("int").alias("back"), F.lit(None).cast("long").alias("n")))
    return shared.repartition("id", "mark").select("id", "mark", F.inline(ends)).where("at is not null") \
        .groupBy("id", "mark", "at").agg(*(F.max(c).alias(c) for c in ("hash", "words", "back", "n")))


def _repeated_chunks(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """``(id, mark, start, end, chunk, first, words, home)`` of first occurrences and of those to remove.

    ``home`` is the document with the first occurrence.
    """
    doc = Window.partitionBy("id", "mark").orderBy("at")
    rarer = F.coalesce(F.col("n") < F.lag("n").over(doc), F.lit(False)) | F.coalesce(F.col("n") < F.lead("n").over(doc), F.lit(False))
    lines = _repeated_lines(docs, min_words).withColumn("joined", F.col("back").isNotNull() & ~rarer) \
        .withColumn("cut", F.pmod(F.xxhash64("hash", F.when(F.col("joined"), F.lag("hash").over(doc))), F.lit(MEAN_LINES)) == 0) \
        .withColumn("place", F.row_number().over(doc)) \
        .withColumn("starts", ~F.col("joined") | F.coalesce(F.lag("cut").over(doc), F.lit(False)))
    since = F.col("place") - F.max(F.when(F.col("starts"), F.col("place"))).over(doc)
    numbered = lines.withColumn("since", since) \
        .withColumn("number", F.sum((F.col("since") % MOST_LINES == 0).cast("int")).over(doc))
    listed = F.sort_array(F.collect_list(F.struct("at", "hash")))
    chunks = stored(numbered.groupBy("id", "mark", "number").agg(
        F.min("at").alias("start"), (F.max("at") + 1).alias("end"), F.min_by("back", "at").alias("back"),
        F.xxhash64(F.transform(listed, lambda x: x["hash"])).alias("chunk"),
        F.count(F.lit(1)).alias("full"), F.sum("words").alias("words")).drop("number"), "line-chunks")

    place = F.struct("id", "mark", "start")
    origin = chunks.groupBy("chunk").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = chunks.alias("c").join(origin.alias("o"), F.col("c.chunk").eqNullSafe(F.col("o.chunk"))) \
        .select("c.*", F.struct("c.id", "c.mark", "c.start").eqNullSafe(F.col("o.origin")).alias("first"),
                F.struct("o.origin.id", "o.origin.mark").alias("home"))

    # Later occurrences that follow one another are one passage, however it was cut, with the blank lines between them.
    doc = Window.partitionBy("id", "mark").orderBy("start")
    follows = F.coalesce(~F.col("first") & ~F.lag("first").over(doc) & (F.lag("end").over(doc) == F.col("back") + 1), F.lit(False))
    passage = Window.partitionBy("id", "mark", "passage")
    enough = (F.sum("full").over(passage) >= min_lines) | (F.sum("words").over(passage) >= min_words)
    return stored(
        repeated.withColumn("follows", follows).withColumn("passage", F.sum((~F.col("follows")).cast("int")).over(doc))
        .withColumn("enough", enough).where("first or enough")
        .select("id", "mark", F.when(F.col("follows"), F.col("back") + 1).otherwise(F.col("start")).alias("start"), "end",
                "chunk", "first", "words", "home"), "repeated-chunks")
