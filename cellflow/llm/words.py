"""Whole texts as words inside Arrow tasks.

A word is a run of characters other than the six ASCII white-space
characters.  Texts are processed in slices of bounded size and words are
numbered per slice, so a function works on numpy arrays of word numbers and
touches each distinct word once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
BLANKS = b" \t\n\v\f\r"


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``limit`` bytes; one longer text is a slice of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the worker lives on, for tasks that may need the memory elsewhere


class Words:
    """The words of a column of texts: distinct words, and per word its number and the row it is in."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.rows = len(texts)
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if fold_case else texts)
        flat, row = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
        real = pc.greater(pc.binary_length(flat), 0)
        coded = flat.filter(real).dictionary_encode()
        self.distinct: pa.Array = coded.dictionary
        self.code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.row = row[real.to_numpy(zero_copy_only=False)].astype(np.int64)
        self.count = np.bincount(self.row, minlength=self.rows)
        self.ends = np.cumsum(self.count)
        self.starts = self.ends - self.count

    def stutters(self) -> np.ndarray:
        """Per word, whether it repeats the word before it in the same text."""
        same = np.zeros(len(self.code), bool)
        same[1:] = (self.code[1:] == self.code[:-1]) & (self.row[1:] == self.row[:-1])
        return same

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        return hash_strings(self.distinct)[self.code]


def hash_strings(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-dependent hash of each ``width`` neighbouring values (windows may span rows: filter them)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, width):
        out = (out ^ (out >> np.uint64(29))) * _MIX + hashes[j:n + j]
    return scramble(out)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text the sorted 64-bit hashes of its distinct runs of ``width`` words, A-Z in lower case.

    A text with fewer words has its whole word sequence as the only element;
    one without words, or null, has the empty set.
    """
    words = Words(texts, fold_case=True)
    h = words.hashes()
    windows = window_hashes(h, width)
    out = []
    for start, end, n in zip(words.starts.tolist(), words.ends.tolist(), words.count.tolist()):
        if n >= width:
            values = np.sort(windows[start:end - width + 1])
            keep = np.empty(len(values), bool)
            keep[0] = True
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            out.append(values[keep])
        else:
            out.append(window_hashes(h[start:end], n) + np.uint64(n) if n else np.zeros(0, np.uint64))
    return out


def byte_counts(texts: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """Per text, how many of its UTF-8 bytes are marked in the 256-entry table ``wanted``."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    data = texts.buffers()[2]
    if data is None or not len(ends) or not ends[-1]:
        return np.zeros(len(texts), np.int64)
    first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
    raw = np.frombuffer(data, np.uint8)[first:first + ends[-1]]
    total = np.concatenate([[0], np.cumsum(wanted[raw], dtype=np.int64)])
    return total[ends] - total[ends - sizes]


def byte_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars)] = 1
    return table
