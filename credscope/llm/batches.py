"""Helpers for Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes that a task works on at a time, so that memory does not follow the batch size.
SLICE_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` holding about ``max_bytes`` of ``column``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def frugal(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow`` that ends by giving freed memory back to the system.

    Spark keeps Python workers for later tasks. One that has worked on large arrays would else
    hold their memory while other stages, perhaps without any Python, need it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
        if trim:
            trim(0)

    return run


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and the position of each text's first word.

    A word is a run of characters other than ASCII white space. A null text has
    no words. The positions have one more entry, the number of words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=starts[1:])
    present = pc.greater(pc.binary_length(words), 0)
    kept = np.zeros(len(words) + 1, np.int64)
    np.cumsum(present.to_numpy(zero_copy_only=False), out=kept[1:])
    return words.filter(present), kept[starts]


def coded(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code for each word and the distinct words that the codes index."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    codes, distinct = coded(words)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.cast(pa.binary()).to_pylist()),
                         np.uint64, len(distinct))
    return hashes[codes] if len(codes) else np.zeros(0, np.uint64)


def follow(previous: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hash of a sequence, from the hash of what comes before and its last word's."""
    mixed = (previous ^ (previous >> _SHIFT)) * _ODD + following
    return (mixed ^ (mixed >> _SHIFT)) * _ODD


def shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted hashes of the distinct ``width``-word sequences of each text.

    A text of fewer words has its whole sequence as its only one; a text
    without words, or a null, has none.
    """
    words, starts = split_words(texts)
    hashes = word_hashes(words)
    joined = hashes
    for k in range(1, width):
        joined = follow(joined[: max(0, len(hashes) - k)], hashes[k:])
    out = []
    for first, last in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if last - first >= width:
            out.append(np.unique(joined[first : last - width + 1]))
        elif last > first:
            whole = hashes[first : first + 1]
            for k in range(first + 1, last):
                whole = follow(whole, hashes[k : k + 1])
            out.append(whole ^ np.uint64(last - first))
        else:
            out.append(hashes[:0])
    return out
