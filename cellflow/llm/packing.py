"""Best-fit packing of token sequences, in a hierarchy of residual rounds.

1. Every task cuts its documents into pieces of at most ``capacity`` tokens and
   packs them best-fit, longest first, one buffer of bounded size at a time.
   Nearly full sequences are final.
2. The underfull rest of all tasks, now only identifiers and lengths, is packed
   again as items, dealt out anew each round, until one task holds the little that
   is left or hardly any find a partner.  Tokens never move; a sequence is the pieces that share its id.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellflow.llm.words import Words, text_slices
from cellflow.session import stored

#: A sequence with at most this share of free places is final in the first round.
SLACK = 0.005
#: Underfull sequences that one task of a later round packs.
ITEMS_PER_TASK = 50_000
#: A round that joins a smaller share of its sequences is the last.
LEAST_JOINED = 0.01
#: Distinct parts of words whose ids a task remembers.
CACHED_PARTS = 400_000
#: Bytes of text that are tokenized and packed at a time.
BUFFER_BYTES = 4 << 20
#: Letters of ASCII and Latin-1, whose lower case is one letter each, then common signs.
LETTERS_THEN_SIGNS = r"^(?P<letters>[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+)(?P<signs>[.,!?;:%*#$&|)]*)$"
LOWER_LETTERS = r"^[a-z\x{DF}-\x{F6}\x{F8}-\x{FF}]+$"
PIECES = "id long, piece int, start long, length int, tokens binary, bin long, offset int, fill int"


class WordTokenizer:
    """Token ids of whole texts, with each distinct run of letters tokenized once per task.

    Valid for tokenizers that drop white space, fold case and never join letters
    with other characters; ``check`` compares a text with the plain result and
    raises where that fails.
    """

    def __init__(self, definition: str):
        self.plain = Tokenizer.from_str(definition)
        self.letters = letters_only(definition)
        self.cache: dict[str, bytes] = {"": b""}

    def check(self, text: str) -> None:
        ids, _ = self.encode(pa.array([text]))
        if ids.tolist() != self.plain.encode(text, add_special_tokens=False).ids:
            raise ValueError("this tokenizer looks across words or at capitals; its words can't be tokenized apart")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has."""
        words = Words(texts)
        # Most words are letters and then punctuation: two parts that return in many words.
        split = pc.extract_regex(words.distinct, LETTERS_THEN_SIGNS)
        letters = pc.if_else(pc.is_valid(split), pc.utf8_lower(pc.struct_field(split, [0])), words.distinct)
        signs = pc.fill_null(pc.struct_field(split, [1]), "")
        parts = pa.concat_arrays([letters, signs]).dictionary_encode()
        pool, first, size = self.tokens(parts.dictionary)
        code = parts.indices.to_numpy().reshape(2, -1).T[words.code].ravel()
        lengths = size[code]
        ends = np.cumsum(lengths, dtype=np.int32)  # a slice of text has far fewer ids
        total = int(ends[-1]) if len(ends) else 0
        place = np.repeat(first[code] - ends + lengths, lengths)
        place += np.arange(total, dtype=np.int32)
        per_text = np.concatenate([[0], ends])
        return pool[place], per_text[2 * words.ends] - per_text[2 * words.starts]

    def tokens(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all parts in one array, and where each part's begin and how many they are."""
        if len(self.cache) > CACHED_PARTS:
            self.cache = {"": b""}
        names, cache = parts.to_pylist(), self.cache
        simple = pc.match_substring_regex(parts, LOWER_LETTERS).to_pylist()
        new = [(p, s) for p, s in zip(names, simple) if p not in cache]
        other = [p for p, s in new if not s]
        for part, coded in zip(other, self.plain.encode_batch_fast(other, add_special_tokens=False)):
            cache[part] = array("I", coded.ids).tobytes()
        letters = [p for p, s in new if s]
        for start in range(0, len(letters), 1000):
            # One text of many words costs less than many texts; word numbers tell their ids apart.
            some = letters[start:start + 1000]
            coded = self.letters.encode_batch([" ".join(some)], add_special_tokens=False)[0]
            data = array("I", coded.ids).tobytes()
            ends = np.cumsum(np.bincount(coded.word_ids, minlength=len(some)) * 4).tolist()
            cache.update(zip(some, map(data.__getitem__, map(slice, [0, *ends], ends))))
        known = [cache[p] for p in names]
        size = np.fromiter(map(len, known), np.int32, len(known)) // 4
        return np.frombuffer(b"".join(known), np.uint32), np.cumsum(size, dtype=np.int32) - size, size


def letters_only(definition: str) -> Tokenizer:
    """The tokenizer for lower-case letters and blanks, without the steps that change or split nothing there."""
    rules = json.loads(definition)
    steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [])
    rules |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "WhitespaceSplit"}, *(s for s in steps if s["type"] == "ByteLevel")]}}
    return Tokenizer.from_str(json.dumps(rules))


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Put items, longest first, each where it leaves the least room; lists of item numbers.

    Open bins are kept by free room, and a bit set of the rooms in use finds the
    smallest that fits, so an item costs the same however many bins are open.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    bins: list[list[int]] = []
    for item in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        length = int(lengths[item])
        fitting = used >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = rooms[room].pop()
            if not rooms[room]:
                used &= ~(1 << room)
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        if room > length:
            rooms[room - length].append(target)
            used |= 1 << (room - length)
    return bins


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``; null and empty texts
    are just ``end_id``.  Only documents longer than ``capacity`` are cut.
    Returns one row per piece: ``id_col, piece, start, length, tokens``
    (little-endian unsigned 32-bit ids), ``sequence_id, offset``.  Repeated rows
    are packed like any others; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    WordTokenizer(definition).check("It's naïve, isn't it?\n\tYES -- 12 o'clock! Größe; ÇA, señor... 100% unbelievably")
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        base, made = TaskContext.get().partitionId() << 33, 0
        for part in text_slices(batches, limit=BUFFER_BYTES):
            ids, counts = tokenizer.encode(part.column("text"))
            pieces = _pieces(ids, counts, capacity, end_id)
            bins = best_fit([len(p[3]) // 4 for p in pieces], capacity)
            names = part.column("id")
            rows = [(pieces[i], base + made + k, offset, fill)
                    for k, members in enumerate(bins) for i, offset, fill in _places(members, pieces)]
            made += len(bins)
            yield pa.RecordBatch.from_arrays([
                names.take(pa.array([r[0][0] for r in rows], pa.int32())),
                pa.array([r[0][1] for r in rows], pa.int32()), pa.array([r[0][2] for r in rows], pa.int64()),
                pa.array([len(r[0][3]) // 4 for r in rows], pa.int32()), pa.array([r[0][3] for r in rows], pa.binary()),
                pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int32()),
                pa.array([r[3] for r in rows], pa.int32())],
                ["id", "piece", "start", "length", "tokens", "bin", "offset", "fill"])

    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, PIECES.replace("id long", f"id {kind}", 1)), "packed-pieces")
    full = F.col("fill") >= capacity * (1 - SLACK)
    moves = _merge_underfull(pieces.where(~full).groupBy("bin").agg(F.max("fill").alias("fill")), capacity)
    kept = pieces.where(full).withColumn("sequence_id", F.col("bin"))
    moved = pieces.where(~full).join(moves, "bin").withColumn("offset", F.col("offset") + F.col("shift"))
    return kept.unionByName(moved.drop("shift")).select(
        F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long"), "tokens", "sequence_id",
        F.col("offset").cast("long"))


def _pieces(ids: np.ndarray, counts: np.ndarray, capacity: int, end_id: int) -> list[tuple[int, int, int, bytes]]:
    """``(row, piece, start, ids)`` of every text, its end id added."""
    out = []
    ends = np.cumsum(counts)
    mark = np.array([end_id], "<u4").tobytes()
    for row, (start, end) in enumerate(zip((ends - counts).tolist(), ends.tolist())):
        data = ids[start:end].astype("<u4", copy=False).tobytes() + mark
        out += [(row, k, k * capacity, data[at:at + 4 * capacity])
                for k, at in enumerate(range(0, len(data), 4 * capacity))]
    return out


def _places(members: list[int], pieces: list[tuple]) -> list[tuple[int, int, int]]:
    sizes = [len(pieces[i][3]) // 4 for i in members]
    offsets = np.cumsum([0, *sizes]).tolist()
    return [(i, at, offsets[-1]) for i, at in zip(members, offsets)]


def _merge_underfull(bins: DataFrame, capacity: int) -> DataFrame:
    """Pack underfull bins as items, in tasks of bounded size; ``(bin, sequence_id, shift)`` for each bin."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        out = []
        for members in best_fit([r["fill"] for r in rows], capacity) if rows else []:
            joined, shift = [], 0
            for i in members:
                joined += [{"bin": b["bin"], "shift": b["shift"] + shift} for b in rows[i]["bins"]]
                shift += rows[i]["fill"]
            out.append({"fill": shift, "bins": joined})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("fill", pa.int32()), ("bins", pa.list_(pa.struct([("bin", pa.int64()), ("shift", pa.int32())])))]))

    schema = "fill int, bins array<struct<bin: long, shift: int>>"
    items = stored(bins.select("fill", F.array(F.struct("bin", F.lit(0).alias("shift"))).alias("bins")), "underfull")
    done = []
    left = items.count()
    while left:
        tasks = -(-left // ITEMS_PER_TASK)
        # Each round deals anew, so that others meet.  Sorting has the same rows meet in every run, whatever order they
        # arrive in.
        dealt = items.repartition(tasks, F.xxhash64(F.col("bins")[0]["bin"], F.lit(len(done)))) \
            .sortWithinPartitions("fill", "bins")
        packed = stored(dealt.mapInArrow(run, schema), "underfull")
        if tasks == 1 or left - packed.count() < LEAST_JOINED * left:
            done.append(packed)
            break
        full = F.col("fill") >= capacity * (1 - SLACK)
        done.append(packed.where(full))
        items = packed.where(~full)
        left = items.count()
    if not done:
        done = [items]
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return every.select(F.col("bins")[0]["bin"].alias("sequence_id"), F.explode("bins").alias("b")) \
        .select("b.bin", "sequence_id", "b.shift")
