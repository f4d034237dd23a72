"""Token files: concatenated ids with document boundaries in Elias-Fano form.

A file holds blocks, each the documents of one range of document ids. A block starts with a
header of nine 64-bit integers: the magic number, the bytes of the block, its place in the
order of all blocks, documents with a null id, the smallest other document id, the number of
token ids, bytes per token id, and the bytes of the two indexes. Two indexes follow, of the document ids and of where each document ends,
then the ids. An index keeps the low bits of its ascending numbers packed and the high bits
in unary, about two bits for each number besides the low ones, and the place of every 256th
number in the unary part, so that any number is found without reading those before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from credscope.llm.batches import coded, slices, split_words
from credscope.llm.tables import stored

MAGIC = 0x31464554  # "TEF1" in the file
SAMPLED = 256
#: Ends every block: the writer of text files needs a line end.
BLOCK_END = "\n"


class EliasFano:
    """Ascending numbers from 0 on, in little more than two bits each besides their low bits."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self._low, self._high, self._samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.int64)
        count = len(numbers)
        top = int(numbers[-1]) if count else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        ones = (numbers >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLED].astype(np.int64))

    def tobytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self._low), len(self._high)], "<i8")
        return b"".join(x.tobytes() for x in (head, self._low, self._high, self._samples.astype("<i8")))

    @classmethod
    def frombytes(cls, data: memoryview) -> EliasFano:
        count, low_bits, n_low, n_high = np.frombuffer(data, "<i8", 4).tolist()
        raw = np.frombuffer(data, np.uint8, n_low + n_high, 32)
        samples = np.frombuffer(data, "<i8", -(-count // SAMPLED), 32 + n_low + n_high)
        return cls(count, low_bits, raw[:n_low], raw[n_low:], samples)

    def _lows(self, first: int, last: int) -> np.ndarray:
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self._low[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :]
        return bits[: end - begin].reshape(last - first, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, index: int) -> int:
        """The number at ``index``, found from the nearest sampled place before it."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        place, missing = int(self._samples[index // SAMPLED]), index % SAMPLED
        byte = place // 8
        seen = -int(np.unpackbits(self._high[byte : byte + 1], bitorder="little")[: place % 8].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(self._high[byte : byte + 64], bitorder="little"))
            if seen + len(ones) > missing:
                place = byte * 8 + int(ones[missing - seen])
                return ((place - index) << self.low_bits) + int(self._lows(index, index + 1)[0])
            seen, byte = seen + len(ones), byte + 64

    def all(self) -> np.ndarray:
        """Every number, in order."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.count]
        return ((ones - np.arange(self.count)) << self.low_bits) + self._lows(0, self.count)


class TokenBlock:
    """One block of a token file; ``document(i)`` finds the ids of its i-th document."""

    def __init__(self, data: memoryview):
        magic, self.size, self.place, self.null_ids, self._base, self.n_ids, width, n_names, n_ends = np.frombuffer(
            data, "<i8", 9).tolist()
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        self._names = EliasFano.frombytes(data[72:])
        self.ends = EliasFano.frombytes(data[72 + n_names :])
        self.ids = np.frombuffer(data, f"<u{width}", self.n_ids, 72 + n_names + n_ends)

    @staticmethod
    def all_in(content: bytes) -> Iterator[TokenBlock]:
        """The blocks of a file, one after another."""
        view = memoryview(content)
        while len(view):
            block = TokenBlock(view)
            yield block
            view = view[block.size + len(BLOCK_END) :]

    @staticmethod
    def build(place: int, doc_ids: list[int | None], ids: list[np.ndarray], width: int) -> bytes:
        """A block of documents in ascending order of their ids, nulls first."""
        known = np.array([i for i in doc_ids if i is not None], np.int64)
        base = int(known[0]) if len(known) else 0
        names = EliasFano.of(known - base).tobytes()
        ends = EliasFano.of(np.cumsum([len(x) for x in ids])).tobytes()
        flat = np.concatenate(ids).astype(f"<u{width}")
        size = 72 + len(names) + len(ends) + flat.nbytes
        head = np.array([MAGIC, size, place, len(doc_ids) - len(known), base, len(flat), width, len(names), len(ends)])
        return b"".join((head.astype("<i8").tobytes(), names, ends, flat.tobytes()))

    def doc_ids(self) -> list[int | None]:
        return [None] * self.null_ids + (self._names.all() + self._base).tolist()

    def document(self, index: int) -> np.ndarray:
        return self.ids[self.ends.select(index - 1) if index else 0 : self.ends.select(index)]


class _WordEncoder:
    """Encodes texts word by word, each distinct word once for many texts.

    Tokens never cross white space, nor the place where punctuation follows a letter or digit.
    Punctuation is therefore a word of its own, unless it starts with an apostrophe.
    """

    _PUNCTUATED = r"([a-z0-9ß-öø-ÿ])([!-&(-/:-@\[-`{-~])"
    #: Words to remember; beyond that the memory starts anew.
    _MOST = 500_000

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        words, starts = split_words(pc.replace_substring_regex(pc.ascii_lower(texts), self._PUNCTUATED, r"\1 \2"))
        codes, distinct = coded(words)
        needed = distinct.to_pylist()
        if len(self._known) > self._MOST:
            self._known.clear()
        new = [w for w in needed if w not in self._known]
        for word, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[word] = np.array(encoded.ids, "<u4").tobytes()
        ids = [self._known[w] for w in needed]
        flat = np.frombuffer(b"".join(ids), "<u4")
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        begins = np.cumsum(lengths) - lengths
        for first, last in zip(starts[:-1], starts[1:], strict=True):
            own = codes[first:last]
            sizes = lengths[own]
            shift = np.repeat(begins[own] - (np.cumsum(sizes) - sizes), sizes)
            yield flat[shift + np.arange(len(shift))]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> _WordEncoder:
    return _WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", block_ids: int = 8 << 20) -> None:
    """Writes the ids of all texts to ``path``, in ascending order of the document ids.

    ``tokenizer_path`` names a tokenizer file that lower-cases, and whose tokens cross neither
    white space nor the place where punctuation follows a letter or digit. Strings of its
    special tokens in a text are ordinary text, and ``end_id`` closes each document. A null text counts as empty; rows with a null document id come first; repeated rows are
    kept, in any order among themselves. A block holds about ``block_ids`` ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        width = 2 if encoder.size <= 1 << 16 and end_id < 1 << 16 else 4
        place = TaskContext.get().partitionId() << 32
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            data = TokenBlock.build(place, names, ids, width)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            for part in slices(batch, "text"):
                for name, own in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text")), strict=True):
                    names.append(name)
                    ids.append(np.append(own, end_id).astype(f"<u{width}"))
                    held += len(own) + 1
                    if held >= block_ids:
                        yield block()
                        names, ids, held, place = [], [], 0, place + 1
        if names:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (in_order.mapInArrow(blocks, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", BLOCK_END).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the token files at ``path``.

    Columns: doc_id; start, the number of ids in all documents before it; n_tokens; and ids,
    as little-endian unsigned 32-bit integers. Files without documents give no rows.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_py() for b in batches for c in b.column(0)):
            found = [(b.place, b.n_ids) for b in TokenBlock.all_in(content)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["place", "n_ids"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_py() for b in batches for c in b.column(0)):
            for block in TokenBlock.all_in(content):
                names, ends = block.doc_ids(), block.ends.all()
                begins = np.append(0, ends[:-1])
                for k in range(0, len(names), 1000):
                    part = slice(k, k + 1000)
                    ids = [block.ids[a:b].astype("<u4").tobytes() for a, b in zip(begins[part], ends[part], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.place] * len(ids), pa.int64()), pa.array(names[part], pa.int64()),
                         pa.array(begins[part]), pa.array(ends[part] - begins[part]), pa.array(ids, pa.binary())],
                        ["place", "doc_id", "start", "n_tokens", "ids"])

    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(files.mapInArrow(heads, "place long, n_ids long")
                    .select("place", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before")))
    found = files.mapInArrow(documents, "place long, doc_id long, start long, n_tokens long, ids binary")
    return found.join(before, "place").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
