"""Frequent phrases and how strongly their words belong together.

Phrases are counted as the paths of a suffix tree over words that is never built
as a whole:

1. *Pairs.*  A phrase is at most as frequent as its rarest pair of neighbours, so
   suffixes end where a pair is rare.  Pairs are counted by a 32-bit hash.
2. *Suffixes.*  Each place in a text gives the up to ``longest`` words that follow;
   equal ones of a task travel as one row.
3. *Vertical partitioning.*  All suffixes with the same first word form a part.  A part
   that would not fit the memory budget is split by its second word, then by its
   third, and so on.  Splitting counts the phrases at which parts are cut.
4. *Subtrees.*  A task takes as many parts as fit its budget, sorts their suffixes and
   reads each phrase's count off as the total of the leaves below it.

What tasks are sent is bounded: a bitmap of fixed size for the frequent pairs, which
lets some rare ones pass, and the phrases where parts are cut, at most ``longest``
for every ``PART_ROWS`` words of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.llm.words import byte_table, hash_strings, scramble, text_slices
from cellflow.session import stored

BREAKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
#: Hashes of pairs are counted in blocks of ``2 ** BLOCK_BITS``; ``FOLD`` neighbouring ones share a bit of the bitmap.
HASH_BITS, BLOCK_BITS, FOLD = 32, 20, 32
#: Counts of one slice are kept up to this number, which stands for "frequent anyway".
MANY = 4095
#: Suffixes that one subtree holds at a time.
PART_ROWS = 400_000
#: Places of a text that are looked at together.
PLACES = 1 << 20
NO_LANGUAGE = "und"


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5,
                 min_count: int = 100, cover: int = 100, part_rows: int = PART_ROWS) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``min_count`` times in a language, with their score.

    A-Z are lower-cased; punctuation and line ends separate pieces, which no phrase
    crosses.  Returns ``lang, phrase, a, l, r, n, score``: ``a`` occurrences, ``n`` words
    of the language, and ``l`` and ``r`` those of the phrase's two parts at the cut where
    ``floor(1000 * a * n / (l * r))`` is lowest (ties to the shortest first part).

    A phrase inside a longer one that has at least ``cover`` percent of its occurrences
    is left out.  Null texts count as empty, a null language as ``und``; other columns
    are ignored.
    """
    if not 2 <= longest or min_count < 1:
        raise ValueError("longest must be at least 2 and min_count at least 1")
    source = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    words = stored(source.mapInArrow(_count_words, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= min_count)
    phrases = stored(_phrase_counts(source, frequent, longest, min_count, part_rows), "phrase-counts")
    every = phrases.unionByName(frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "n"))
    return _closed(_scored(phrases, every, totals), phrases, cover)


def best_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` best phrases of each language with their ``rank``: by score, then occurrences, then phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


# --- texts -----------------------------------------------------------------------

_LETTER = np.ones(256, bool)
_LETTER[list(BREAKS + BLANKS)] = False
_BREAK = byte_table(BREAKS).astype(bool)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, and for each word in order its number, its text's row and the piece it is in."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    if not total:
        return pa.array([], pa.string()), *(np.zeros(0, np.int64) for _ in range(3))
    first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[first:first + total]
    letter = _LETTER[raw]
    starts_text = np.zeros(total + 1, bool)
    starts_text[ends - sizes] = True
    starts_text = starts_text[:total]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1] | starts_text[1:]
    at = np.flatnonzero(begins)
    kept = np.concatenate([[0], np.cumsum(letter, dtype=np.int64)])
    offsets = np.append(kept[at], kept[-1]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[letter]]))
    coded = words.dictionary_encode()
    piece = np.cumsum(_BREAK[raw] | starts_text, dtype=np.int64)[at]
    row = np.searchsorted(ends, at, side="right")
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), row, piece


def _languages(part: pa.RecordBatch, row: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct languages of a slice, and the number of each word's language."""
    coded = part.column("lang").dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)[row]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words, code, row, _ = split_pieces(part.column("text"))
        if not len(code):
            continue
        languages, lang = _languages(part, row)
        pair, n = np.unique(lang * len(words) + code, return_counts=True)
        lang, code = np.divmod(pair, len(words))
        yield pa.RecordBatch.from_arrays([
            languages.take(pa.array(lang)), words.take(pa.array(code)), pa.array(n, pa.int64())], ["lang", "word", "n"])


# --- pairs -----------------------------------------------------------------------

def _pair_hashes(words: pa.Array, languages: pa.Array, code: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one and its language; the last word has none."""
    own, tongue = hash_strings(words), hash_strings(languages)
    mixed = scramble(own[code[:-1]] + tongue[lang[:-1]]) + own[code[1:]]
    return (scramble(mixed) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each slice's pairs, four bytes a pair: ``(block, pairs)``."""
    for part in text_slices(batches):
        words, code, row, piece = split_pieces(part.column("text"))
        if len(code) < 2:
            continue
        languages, lang = _languages(part, row)
        hashes = _pair_hashes(words, languages, code, lang)[piece[:-1] == piece[1:]]
        pair, n = np.unique(hashes, return_counts=True)
        packed = ((pair & (1 << BLOCK_BITS) - 1) << 12 | np.minimum(n, MANY)).astype("<u4")
        block, first = np.unique(pair >> BLOCK_BITS, return_index=True)
        offsets = (np.append(first, len(pair)) * 4).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(block, pa.int32()),
            pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])],
            ["block", "pairs"])


def _frequent_pairs(source: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap that holds every frequent pair; its size is fixed (16 MB)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(1 << BLOCK_BITS, np.int64)

        def done() -> pa.RecordBatch:
            bits = np.packbits((total >= min_count).reshape(-1, FOLD).any(axis=1), bitorder="little")
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bits.tobytes()])], ["block", "bits"])
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("pairs")):
                if number != block:
                    if block is not None:
                        yield done()
                    block = number
                    total[:] = 0
                pairs = np.frombuffer(data.as_buffer(), "<u4")
                n = (pairs & MANY).astype(np.int64)
                total[pairs >> 12] += np.where(n == MANY, max(min_count, MANY), n)
        if block is not None:
            yield done()

    size = (1 << BLOCK_BITS) // FOLD // 8
    bitmap = np.zeros(size << HASH_BITS - BLOCK_BITS, np.uint8)
    counts = source.mapInArrow(_count_pairs, "block int, pairs binary").repartition("block").sortWithinPartitions("block")
    for row in counts.mapInArrow(add, "block int, bits binary").toLocalIterator():
        bitmap[row.block * size:(row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bitmap


# --- suffixes --------------------------------------------------------------------

def _suffixes(bitmap, longest: int):
    """``(lang, suffix, words, n)``: suffixes of frequent pairs, equal ones of a slice as one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, code, row, piece = split_pieces(part.column("text"))
            if len(code) < 2:
                continue
            languages, lang = _languages(part, row)
            slot = _pair_hashes(words, languages, code, lang) // FOLD
            joined = np.zeros(len(code), bool)  # whether a phrase may go on from this word to the next
            joined[:-1] = (bitmap.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool) & (piece[:-1] == piece[1:])
            for start in range(0, len(code), PLACES):
                at = start + np.flatnonzero(joined[start:start + PLACES])
                columns, going = [code[at]], np.ones(len(at), bool)
                for d in range(1, longest):
                    going = going & joined[np.minimum(at + d - 1, len(code) - 1)]
                    columns.append(np.where(going, code[np.minimum(at + d, len(code) - 1)], -1))
                if len(at):
                    yield _distinct_suffixes(words, languages, lang[at], columns)
    return run


def _distinct_suffixes(words: pa.Array, languages: pa.Array, lang: np.ndarray,
                       columns: list[np.ndarray]) -> pa.RecordBatch:
    order, begins = _sorted_paths([lang, *columns])
    first = order[begins]
    n = np.diff(np.append(begins, len(order)))
    columns = [c[first] for c in columns]
    text = [words.take(pa.array(c, mask=c < 0)) for c in columns]
    return pa.RecordBatch.from_arrays([
        languages.take(pa.array(lang[first])),
        pc.binary_join_element_wise(*text, " ", null_handling="skip"),
        pa.array(sum((c >= 0).astype(np.int32) for c in columns), pa.int32()), pa.array(n, pa.int64())],
        ["lang", "suffix", "words", "n"])


def _sorted_paths(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by all columns, and where rows differ from the one before."""
    packed = []
    for i in range(0, len(columns), 2):
        pair = columns[i:i + 2]
        width = int(pair[-1].max(initial=0)) + 2
        packed.append(pair[0] * width + pair[1] + 1 if len(pair) == 2 else pair[0])
    order = np.lexsort(packed[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in packed:
        new[1:] |= c[order[1:]] != c[order[:-1]]
    return order, np.flatnonzero(new)


# --- counting --------------------------------------------------------------------

def _phrase_counts(source: DataFrame, frequent: DataFrame, longest: int, min_count: int, part_rows: int) -> DataFrame:
    """``(lang, phrase, words, n)`` of every phrase of two or more words that is frequent enough."""
    bitmap = source.sparkSession.sparkContext.broadcast(_frequent_pairs(source, min_count))
    suffixes = stored(source.mapInArrow(_suffixes(bitmap, longest), "lang string, suffix string, words int, n long"),
                      "suffixes")
    # The phrases at which parts are cut: each stands for more than part_rows suffixes.
    cut = stored(frequent.where(F.col("n") > part_rows).select("lang", F.col("word").alias("phrase"), "n"), "cut-words")
    placed, cuts = suffixes.withColumn("depth", F.lit(1)), []
    for depth in range(1, longest):
        if cut.isEmpty():
            break
        cuts.append(cut.withColumn("words", F.lit(depth)))
        # A phrase never holds a line end, so the two parts of a key can't be mistaken.
        keys = [f"{row.phrase}\n{row.lang}" for row in cut.toLocalIterator()]
        here = F.concat(F.substring_index("suffix", " ", depth), F.lit("\n"), "lang")
        placed = placed.withColumn("depth", F.when(here.isin(keys), depth + 1).otherwise(F.col("depth")))
        cut = stored(
            placed.where((F.col("depth") == depth + 1) & (F.col("words") > depth))
            .groupBy("lang", F.substring_index("suffix", " ", depth + 1).alias("phrase")).agg(F.sum("n").alias("n"))
            .where(F.col("n") > part_rows), "cut-phrases")
    part = F.hash("lang", F.expr("substring_index(suffix, ' ', depth)"))
    counted = (placed.select(part.alias("part"), "depth", "lang", "suffix", "n").repartition("part")
               .sortWithinPartitions("part")
               .mapInArrow(_subtrees(longest, min_count, part_rows), "lang string, phrase string, words int, n long"))
    for known in cuts[1:]:
        counted = counted.unionByName(known.where(F.col("n") >= min_count))
    return counted


def _subtrees(longest: int, min_count: int, part_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            part = batch.column("part").to_numpy()
            start = 0
            if rows >= part_rows:  # full: the part that is being read ends the subtree
                last = held[-1].column("part")[-1].as_py()
                start = int(np.searchsorted(part != last, True))
                held.append(batch.slice(0, start))
                if start < len(part):
                    yield subtree_counts(pa.Table.from_batches(held), longest, min_count)
                    held, rows = [], 0
                elif rows >= 2 * part_rows:  # only equal suffixes can repeat this often
                    held = pa.Table.from_batches(held).group_by(["part", "depth", "lang", "suffix"]).aggregate(
                        [("n", "sum")]).rename_columns({"n_sum": "n"}).select(batch.schema.names).to_batches()
                    rows = sum(b.num_rows for b in held)
            if start < len(part):
                held.append(batch.slice(start))
            rows += batch.num_rows - start
        if held:
            yield subtree_counts(pa.Table.from_batches(held), longest, min_count)
    return run


def subtree_counts(rows: pa.Table, longest: int, min_count: int) -> pa.RecordBatch:
    """Sort ``(depth, lang, suffix, n)`` and add up the leaves below each path of at least ``depth`` and two words."""
    rows = rows.combine_chunks()
    lang = pc.cast(rows.column("lang"), pa.string()).combine_chunks().dictionary_encode()
    split = pc.split_pattern(rows.column("suffix").combine_chunks(), " ")
    coded = split.flatten().dictionary_encode()
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    path = np.full((longest, len(sizes)), -1, np.int64)
    place = np.arange(len(coded)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    path[place, np.repeat(np.arange(len(sizes)), sizes)] = coded.indices.to_numpy(zero_copy_only=False)
    tongue = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    order, _ = _sorted_paths([tongue, *path])
    path, tongue = path[:, order], tongue[order]
    n, depth = rows.column("n").to_numpy()[order], rows.column("depth").to_numpy()[order]
    new = np.zeros(len(order), bool)
    new[:1] = True
    new[1:] = (tongue[1:] != tongue[:-1]) | (path[0, 1:] != path[0, :-1])
    out = []
    for words in range(2, longest + 1):
        new[1:] |= path[words - 1, 1:] != path[words - 1, :-1]
        begins = np.flatnonzero(new)
        total = np.add.reduceat(n, begins) if len(begins) else n
        good = begins[(total >= min_count) & (path[words - 1, begins] >= 0) & (depth[begins] <= words)]
        text = [coded.dictionary.take(pa.array(path[d, good])) for d in range(words)]
        out.append(pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(tongue[good])), pc.binary_join_element_wise(*text, " "),
            pa.array(np.full(len(good), words), pa.int32()), pa.array(total[np.searchsorted(begins, good)], pa.int64())],
            ["lang", "phrase", "words", "n"]))
    return pa.Table.from_batches(out).combine_chunks().to_batches()[0] if sum(b.num_rows for b in out) else out[0]


# --- scores ----------------------------------------------------------------------

def _scored(phrases: DataFrame, every: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase at its weakest cut."""
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"),
                             "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    for name, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(every.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])

    cuts = cuts.join(F.broadcast(totals), "lang").withColumnRenamed("total", "n")
    # Decimals of 38 digits: the products can pass 64 bits.
    score = F.expr("CAST(1000 * a AS DECIMAL(19,0)) * CAST(n AS DECIMAL(19,0))"
                   " div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def _closed(scored: DataFrame, phrases: DataFrame, cover: int) -> DataFrame:
    """Without phrases that a longer one covers.

    A phrase is at least as frequent as any that holds it, so only those one word longer need a look.
    """
    longer = phrases.where("words > 2")
    inner = longer.select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    most = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    return scored.join(most, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a"))).drop("longer")
