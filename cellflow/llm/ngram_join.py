"""Similarity join of documents on word n-grams, with multi-match prefixes of adaptive length.

A document is the set of its distinct runs of ``width`` words.  Two documents
link when ``100 * |A and B| >= percent * |A or B|``.

How links are found without comparing all pairs:

1. *Classes.*  Documents with equal sets form one class; only its smallest id
   takes part further on, so thousands of copies cost as much as one text.
2. *Rare first.*  All n-grams are counted into a table of fixed size.  Sorted
   by that count, similar sets must share ``m`` elements among their first
   ``size - needed + m`` ones, for every ``m``.
3. *Adaptive prefixes.*  Each document picks its ``m``: a longer prefix costs
   more index rows, but a partner must then share ``m`` of them.  Documents
   whose n-grams are frequent, and so would meet many candidates, ask for more.
   A partner that is no smaller must share more elements, so for such partners
   only the first part of the prefix counts.  The smaller text of a pair is always
   held to that part: pages with common boilerplate that stay below the threshold
   then rarely meet.
4. *Groups of candidates.*  Candidate pairs join documents to groups.  Within a
   group every pair of compatible size is compared exactly, in blocks of bounded
   size that Spark deals out.  An n-gram that very many prefixes share links its
   documents to one group directly, so no list of pairs is written for it.

Every link is found: no cap drops a partner.  The work for a group of ``k``
different texts that resemble each other grows with ``k * k / block`` blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.llm.components import connected_components, lowest_linked
from cellflow.llm.words import shingle_sets, text_slices
from cellflow.session import stored

SKETCH_BITS = 20
SKETCH_BLOCK = 1 << 14
MAX_MATCHES = 8
#: Cost of verifying one candidate, in index rows.
CANDIDATE_COST = 10.0
#: Chance that an n-gram of unremarkable count has another owner.
BACKGROUND = 0.15
PAIR_LIMIT = 64
BLOCK_DOCS = 256


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Link near duplicates and return every input row's group.

    Returns ``id_col``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable by links, itself included) and ``n_links`` (documents
    it links with directly, copies included); one row per input row.

    Ids are longs.  Texts without words, null texts and rows without an id link
    with nothing; a null id keeps a null component.  Rows that share an id are
    one document as far as groups are concerned.  Other columns are ignored.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be in 1..100 and width at least 1")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scanned = stored(source.mapInArrow(_scan(width), "id long, size int, digest binary, block int, counts binary"),
                     "shingle-scan")
    sizes = scanned.where("block is null").select("id", "size", "digest")
    classes = sizes.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    # The null-safe comparison makes Spark shuffle both sides anew, so it can split a class that holds many rows.
    members = stored(
        sizes.alias("s").join(classes.alias("c"), F.col("s.digest").eqNullSafe(F.col("c.digest"))
                              & F.col("s.id").isNotNull(), "left")
        .select("s.id", "s.size", "c.rep", "c.copies"), "shingle-classes")

    counts = _sketch(scanned)
    postings = stored(_shared_postings(source, width, percent, counts), "shingle-postings")
    groups = stored(_candidate_groups(postings, members, percent), "candidate-groups")
    links = stored(_verify(source, groups, members, width, percent), "duplicate-links")

    found = connected_components(links, "rep", "root").withColumnRenamed("node", "rep")
    degree = links.groupBy("rep").agg(F.sum("links").alias("links"))
    labels = degree.join(found, "rep", "left").select("rep", "links", F.coalesce("component", "rep").alias("component"))
    return members.join(labels, "rep", "left").select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "rep", "id").alias("component_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep the fullest document of each group of near duplicates, with all its columns.

    That is the one with the most different runs of words, the smallest id among equals.
    A passage that an earlier step left in only one document of a group makes that
    document fuller than the others, so the passage isn't lost with it.
    Rows are told apart by a number of their own: different texts that share an id, or
    have none, are different documents.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "numbered-documents")
    plain = rows.select("key", F.col(f"row.`{id_col}`").alias("id"), F.col(f"row.`{text_col}`").alias("text"))
    linked = stored(near_duplicates(plain, "key", "text", **options).where("n_links > 0").select("key", "n_shingles", "component_id"),
                    "duplicate-groups")
    first = F.min(F.struct((-F.col("n_shingles")).alias("fewer"), F.col("id").isNull(), "id", "key")).alias("first")
    kept = linked.join(plain.select("key", "id"), "key").groupBy("component_id").agg(first).select("first.key")
    extra = stored(linked.join(kept, "key", "left_anti").select("key"), "duplicate-rows")
    return rows.join(extra.hint("merge"), "key", "left_anti").select("row.*")


def _scan(width: int):
    """Set size and digest of every document, and this task's n-gram counts in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"), width)
            if part.num_rows:
                counts += np.bincount(_bucket(np.concatenate(sets)), minlength=len(counts))
            n = part.num_rows
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([len(s) for s in sets], pa.int32()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["id", "size", "digest", "block", "counts"])
        used = [i for i in range(len(counts) // SKETCH_BLOCK)
                if counts[i * SKETCH_BLOCK:(i + 1) * SKETCH_BLOCK].any()]
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.int32()), pa.nulls(len(used), pa.binary()),
            pa.array(used, pa.int32()),
            pa.array([counts[i * SKETCH_BLOCK:(i + 1) * SKETCH_BLOCK].astype("<i8").tobytes() for i in used],
                     pa.binary())], ["id", "size", "digest", "block", "counts"])
    return run


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _sketch(scanned: DataFrame) -> np.ndarray:
    """Counts of all tasks summed block by block; the result has a fixed size (8 MB)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(data, "<i8")
                sums[block] = sums[block] + part if block in sums else part
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["block", "counts"])
    parts = scanned.where("block is not null").select("block", "counts").repartition("block")
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for row in parts.mapInArrow(add, "block int, counts binary").collect():
        counts[row.block * SKETCH_BLOCK:(row.block + 1) * SKETCH_BLOCK] = np.frombuffer(row.counts, "<i8")
    return counts


def needed_overlap(size, percent: int):
    """Fewest common elements that a set of this size has with any set it links with."""
    return (size * percent + 99) // 100


def prefix(values: np.ndarray, frequency: np.ndarray, load: float, percent: int) -> tuple[np.ndarray, int, int]:
    """The rare-first prefix of one set, how many of its elements a partner must share, and its near part.

    A partner of the same size or a larger one shares them within the near part, the
    first so many elements of the prefix.
    ``frequency`` holds the sketch count of each element and ``load`` the mean
    count of a sketch entry, which is what other n-grams add to each count.
    """
    order = np.lexsort((values, frequency))
    size, needed = len(values), int(needed_overlap(len(values), percent))
    most = min(MAX_MATCHES, needed)
    longest = min(size, size - needed + most)
    others = np.cumsum(np.maximum(frequency[order[:longest]] - load - 1, 0) + BACKGROUND)
    # |A and B| >= percent / (100 + percent) * (|A| + |B|), and a near partner has |B| >= |A|.
    apart = size - (2 * percent * size + 99 + percent) // (100 + percent)
    options = np.arange(1, most + 1)
    cost = size - needed + options + CANDIDATE_COST * others[apart + options - 1] / options
    matches = int(np.argmin(cost)) + 1
    return values[order[:size - needed + matches]], matches, apart + matches


def _shared_postings(source: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``(token, id, size, matches, near)`` of all prefixes, without the n-grams that only one document has."""
    shared = source.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        load = table.sum() / len(table)
        seen: set[bytes] = set()
        for part in text_slices(batches):
            tokens, lengths, rows, sizes, matches, near = [], [], [], [], [], []
            ids = part.column("id").to_pylist()
            for i, values in enumerate(shingle_sets(part.column("text"), width)):
                if not len(values) or ids[i] is None:
                    continue
                digest = hashlib.blake2b(values, digest_size=16).digest()
                if digest in seen:  # a copy in the same task; classes keep it linked
                    continue
                seen.add(digest)
                head, need, close = prefix(values, table[_bucket(values)].astype(np.float64), load, percent)
                tokens.append(head)
                lengths.append(len(head))
                rows.append(ids[i])
                sizes.append(len(values))
                matches.append(need)
                near.append(np.arange(len(head)) < close)
            if tokens:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(rows, lengths), pa.int64()),
                    pa.array(np.repeat(sizes, lengths), pa.int32()),
                    pa.array(np.repeat(matches, lengths), pa.int32()), pa.array(np.concatenate(near))],
                    ["token", "id", "size", "matches", "near"])

    rows = source.mapInArrow(run, "token long, id long, size int, matches int, near boolean")
    same = Window.partitionBy("token")
    return rows.select("*", F.min("id").over(same).alias("first"), F.max("id").over(same).alias("last")) \
        .where("first < last").drop("first", "last")


def _candidate_groups(postings: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``(rep, group, size)``: classes that may link with another class of the same group."""
    # Ids that repeat in the input keep one class, the smallest.
    reps = members.where("rep is not null").groupBy("id").agg(F.min("rep").alias("rep"))
    index = postings.join(reps, "id").groupBy("token", "rep").agg(
        F.max("size").alias("size"), F.min("matches").alias("matches"), F.max("near").alias("near"))
    index = stored(index, "candidate-index")
    close = F.when(F.col("near"), F.col("size"))
    owners = index.groupBy("token").agg(F.count(F.lit(1)).alias("owners"), F.min(close).alias("low"), F.max(close).alias("high"))
    few = owners.where(f"owners between 2 and {PAIR_LIMIT} and low is not null").select("token")
    many = owners.where(f"owners > {PAIR_LIMIT} and low is not null").select("token", "low", "high")
    listed = index.join(few, "token")
    a, b = listed.alias("a"), index.alias("b")
    pairs = (
        a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.rep") < F.col("b.rep"))
               & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
               & F.when(F.col("a.size") <= F.col("b.size"), F.col("a.near")).otherwise(F.col("b.near")))
        .groupBy(F.col("a.rep").alias("a"), F.col("b.rep").alias("b"))
        .agg(F.count(F.lit(1)).alias("common"), F.min(F.least("a.matches", "b.matches")).alias("needed"))
        .where("common >= needed").select("a", "b"))
    # Owners that are no near one themselves only matter where a near one is small enough for them, and not too small.
    crowd = index.join(many, "token").where(
        F.col("near") | ((F.col("size") >= F.col("low")) & (percent * F.col("size") <= 100 * F.col("high")))).select("token", "rep")
    crowd = stored(crowd, "crowded-postings")
    stars = crowd.join(crowd.groupBy("token").agg(F.min("rep").alias("hub")), "token").where("rep <> hub") \
        .select(F.col("hub").alias("a"), F.col("rep").alias("b"))
    labels = connected_components(pairs.unionByName(stars.distinct()))
    roots = labels.select(F.col("component").alias("node"), "component").distinct()
    return labels.unionByName(roots).withColumnsRenamed({"node": "rep", "component": "group"}) \
        .join(index.groupBy("rep").agg(F.max("size").alias("size")), "rep")


def _verify(source: DataFrame, groups: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the classes of each group; ``(rep, root, links)`` per class, block and connected part."""
    # Sizes of linked sets differ by less than one band, so a class meets its own and the two next bands.
    step = math.log(100 / percent) * 1.0001 if percent < 100 else 1e-9
    banded = groups.withColumn("band", F.floor(F.log("size") / F.lit(step)).cast("long"))
    totals = groups.groupBy("group").agg(F.count(F.lit(1)).alias("total"))
    banded = banded.join(totals, "group").withColumn(
        "band", F.when(F.col("total") > BLOCK_DOCS, F.col("band")).otherwise(F.lit(0).cast("long")))
    parts = banded.groupBy("group", "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("parts"))
    around = parts
    for name, shift in (("before", 1), ("after", -1)):
        other = parts.select("group", (F.col("band") + shift).alias("band"), F.col("parts").alias(name))
        around = around.join(other, ["group", "band"], "left")
    placed = banded.join(around, ["group", "band"]).withColumn(
        "part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))

    def tasks(low_band, low_part, high_band, high_part, side):
        return F.struct(low_band.alias("low_band"), low_part.alias("low_part"), high_band.alias("high_band"),
                        high_part.alias("high_part"), F.lit(side).alias("side"))

    band, part = F.col("band"), F.col("part")
    own = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: tasks(
        band, F.least(part, p), band, F.greatest(part, p), 0).withField("side", (part > p).cast("int")))
    empty = F.filter(own, lambda _: F.lit(False))
    up = F.when(F.col("after").isNull(), empty).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("after") - 1), lambda p: tasks(band, part, band + 1, p, 0)))
    down = F.when(F.col("before").isNull(), empty).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("before") - 1), lambda p: tasks(band - 1, p, band, part, 1)))
    copies = members.where("rep = id").groupBy("rep").agg(F.max("copies").alias("copies"))
    placed = placed.join(copies, "rep").select("rep", "group", "copies", F.concat(own, up, down).alias("tasks"))
    # The plan grows with the corpus, so it is never broadcast, whatever its size here.
    work = source.where("text is not null") \
        .join(stored(placed, "comparison-plan").hint("merge"), F.col("id") == F.col("rep")) \
        .select("rep", "group", "copies", "text", F.explode("tasks").alias("task")) \
        .select("group", "task.*", "rep", "copies", "text")
    key = ["group", "low_band", "low_part", "high_band", "high_part"]
    return work.repartition(*key).sortWithinPartitions(*key, "rep").mapInArrow(
        _compare(width, percent), "rep long, root long, links long")


def _compare(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, {}
        out: list[tuple[int, int, int]] = []
        for part in text_slices(batches):
            keys = list(zip(*(part.column(i).to_pylist() for i in range(5))))
            sides, reps, copies = (part.column(c).to_pylist() for c in ("side", "rep", "copies"))
            for i, values in enumerate(shingle_sets(part.column("text"), width)):
                if keys[i] != current:
                    out += link_block(list(rows.values()), current, percent) if rows else []
                    current, rows = keys[i], {}
                rows[reps[i]] = (reps[i], sides[i], copies[i], values)
            if out:
                yield _links(out)
                out = []
        if rows:
            yield _links(link_block(list(rows.values()), current, percent))
    return run


def _links(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["rep", "root", "links"])


def link_block(rows: list[tuple], key: tuple, percent: int) -> list[tuple[int, int, int]]:
    """Exact links within one block, or between its two sides.

    ``rows`` holds (id, side, copies, set).  Returns per linked id the smallest
    id it is connected with here, and how many documents it links with.
    """
    n = len(rows)
    if n < 2:
        return []
    sizes = np.array([len(r[3]) for r in rows], np.int64)
    common = common_elements([r[3] for r in rows])
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    if key[1:3] != key[3:5]:  # two different blocks: pairs within each are another task's
        side = np.array([r[1] for r in rows])
        linked &= side[:, None] != side[None, :]
    weight = linked @ np.array([r[2] for r in rows], np.int64)
    ids = np.array([r[0] for r in rows], np.int64)
    root = lowest_linked(ids, linked)
    return [(int(ids[i]), int(root[i]), int(weight[i])) for i in np.flatnonzero(weight)]


def common_elements(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices over the elements that several sets have."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    number = np.cumsum(np.r_[False, values[1:] != values[:-1]])
    several = np.bincount(number)[number] > 1
    number = np.unique(number[several], return_inverse=True)[1]
    row = row[several]
    out = np.zeros((n, n), np.int64)
    for start in range(0, int(number.max()) + 1 if len(number) else 0, columns):
        low, high = np.searchsorted(number, [start, start + columns])
        block = np.zeros((n, min(columns, int(number[high - 1]) - start + 1)), np.float32)
        block[row[low:high], number[low:high] - start] = 1
        out += (block @ block.T).astype(np.int64)
    return out
