"""A sparse document-term matrix whose columns are the words of the whole corpus.

Each task counts the words of a few megabytes of text at a time in compressed sparse row
form: one array of entries and one of row starts, which is also how Arrow and Parquet keep
lists. So every file of the matrix is a shard. The distinct words of all shards form one
dictionary, which numbers them by their hashes and moves the few that would share a number:
tasks number words without looking anything up, and none ever holds the whole dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.batches import coded, slices, split_words
from credscope.llm.tables import stored

#: Spark's seed for ``xxhash64``.
_SEED = 42
#: Room for all numbers of a file in its own dictionary, so that an entry takes two or three bytes, not eight.
_WRITER = {"parquet.dictionary.page.size": 16 << 20, "parquet.block.size": 64 << 20}


def _shard(texts: pa.Array, bits: int, moved: dict[str, int]) -> dict[str, pa.Array]:
    words, starts = split_words(texts)
    codes, distinct = coded(words)
    names = distinct.cast(pa.binary()).to_pylist()
    numbers = np.fromiter((xxhash.xxh64_intdigest(w, _SEED) for w in names), np.uint64, len(names))
    if moved:
        for place, word in enumerate(distinct.to_pylist()):
            if word in moved:
                numbers[place] = xxhash.xxh64_intdigest(names[place] + b" " * moved[word], _SEED)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    cells, counts = np.unique(owner * max(len(names), 1) + codes, return_counts=True)
    row, column = np.divmod(cells, max(len(names), 1))
    ends = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
    terms = (numbers >> np.uint64(64 - bits)).view(np.int64)[column]
    # The words of the shard stand on its first row.
    of_first = pa.array([0] + [len(names)] * len(texts), pa.int32())
    return {"terms": pa.ListArray.from_arrays(ends, pa.array(terms)), "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
            "words": pa.ListArray.from_arrays(of_first, distinct.cast(pa.string()))}


def _number(word: Column, bits: int, moved: dict[str, int]) -> Column:
    """The number of a word: its hash, or that of the word and some spaces if it was ``moved``."""
    spelled = word
    for other, spaces in moved.items():
        spelled = F.when(word == other, other + " " * spaces).otherwise(spelled)
    return F.shiftrightunsigned(F.xxhash64(spelled), 64 - bits) if bits < 64 else F.xxhash64(spelled)


def term_matrix(docs: DataFrame, text: str = "text", bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The word counts of all documents, and the dictionary of the corpus (word, term).

    Words are runs of characters other than ASCII white space; case matters. The first table
    has the documents' other columns in ``row``, and for each word of the text its number in
    ``terms`` and its count in ``counts``. Repeated documents are rows of their own; a null, empty
    or blank text has no entries, and an empty table gives two empty ones.
    """
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*(others or [F.lit(0)])).alias("row"),
                       F.col(text).alias("text"))
    moved: dict[str, int] = {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"row": part.column("row"), **_shard(part.column("text"), bits, moved)})

    kind = rows.schema["row"].dataType.simpleString()
    while True:
        shards = stored(rows.mapInArrow(count, f"row {kind}, terms array<long>, counts array<int>, words array<string>"), _WRITER)
        words = shards.select(F.explode("words").alias("word")).distinct()
        dictionary = words.withColumn("term", _number(F.col("word"), bits, moved))
        # Equal hashes are so rare that even a hundred billion words have only a few hundred.
        shared = dictionary.groupBy("term").count().where("count > 1").select("term").collect()
        if not shared:
            return shards.drop("words"), dictionary
        clashing = dictionary.where(F.col("term").isin([r.term for r in shared])).orderBy("term", "word").collect()
        moved |= {b.word: moved.get(b.word, 0) + 1 for a, b in pairwise(clashing) if a.term == b.term}
