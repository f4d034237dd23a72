"""Byte-level BPE encoding and decoding of whole documents.

A document longer than a chunk is split into overlapping chunks, and each chunk is
pre-tokenised on its own. Where the boundaries that two neighbours find in their overlap
agree, both are at a true boundary of the whole text, so the text is cut there and the
pieces are encoded in parallel. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Characters before the end of a chunk whose boundaries may depend on what follows.
_MARGIN = 8


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


class ByteBpe:
    """Encodes and decodes columns by a file of byte-level BPE ranks."""

    def __init__(self, spark: SparkSession, ranks_path: str, chunk_chars: int = 32_768,
                 overlap_chars: int = 1_024):
        if not 2 * _MARGIN <= overlap_chars <= chunk_chars:
            raise ValueError("the overlap must hold 16 characters at least and no more than a chunk")
        with open(ranks_path, "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())
        self._chunk, self._overlap = chunk_chars, overlap_chars

    def encode_text(self, text: Column) -> Column:
        """The ids of each text, as one piece; a null counts as empty."""
        ranks = self._ranks

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding, ids, ends = _encoding(ranks.value), array("i"), [0]
            for text in texts:
                ids.extend(encoding.encode_ordinary(text.as_py() or ""))
                ends.append(len(ids))
            values = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The joined bytes of each list of ids; null for a null list."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value)
            return pa.array([None if x is None else encoding.decode_bytes(x)
                             for x in (row.as_py() for row in lists)], pa.binary())

        return decode(ids)

    def encode(self, docs: DataFrame, text: str = "text", out: str = "ids") -> DataFrame:
        """``docs`` with the ids of its whole texts in the column ``out``.

        Rows keep all their columns, repeated rows stay repeated, and an older column
        named ``out`` is replaced. A null or empty text has an empty list. An empty table
        gives an empty one.
        """
        if out in docs.columns:
            docs = docs.drop(out)
        others = [c for c in docs.columns if c != text]
        # The text stands beside the other columns, so that it isn't carried along if nobody asks for it.
        rows = docs.select(F.struct(*(others or [F.lit(0)])).alias("row"), F.col(text).alias("text"))
        is_long = F.coalesce(F.length("text") > self._chunk, F.lit(False))
        short = rows.where(~is_long).select("row", "text", self.encode_text(F.col("text")).alias("ids"))
        long = rows.where(is_long).withColumn("key", F.sha2("text", 256))
        ids = self._encode_pieces(self._stitched(long.select("key", "text")))
        encoded = short.unionByName(long.join(ids, "key").select("row", "text", "ids"))
        return encoded.select(*[(F.col("text") if c == text else F.col("row")[c]).alias(c) for c in docs.columns], F.col("ids").alias(out))

    def _chunks(self, text: Column) -> Column:
        size, overlap = self._chunk, self._overlap

        @F.arrow_udf("array<string>")
        def split(texts: pa.Array) -> pa.Array:
            return pa.array([[t[i : i + size + overlap] for i in range(0, len(t), size)]
                             for t in texts.to_pylist()], pa.list_(pa.string()))

        return split(text)

    def _boundaries(self, chunk: Column) -> Column:
        """Where pieces begin near a chunk's start, and near the start of the next chunk."""
        size, overlap = self._chunk, self._overlap

        @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
        def find(chunks: pa.Array) -> pa.Array:
            pattern, heads, tails = regex.compile(SPLIT_PATTERN), [], []
            for text in chunks.to_pylist():
                sure = len(text) - _MARGIN
                # A cut after white space would change how that white space is split.
                ends = np.array([0, *(e for m in pattern.finditer(text)
                                      if (e := m.end()) <= sure and not text[e - 1].isspace())], np.int32)
                heads.append(ends[ends <= overlap])
                tails.append(ends[ends >= size] - size)
            return pa.StructArray.from_arrays([_lists(heads, pa.int32()), _lists(tails, pa.int32())], ["head", "tail"])

        return find(chunk)

    def _stitched(self, texts: DataFrame) -> DataFrame:
        """The pieces (key, part, text) that the long ``texts`` (key, text) are cut into.

        If the boundaries of some chunk don't meet its predecessor's within the overlap, as
        in one endless word, the text from that predecessor on is a single piece.
        """
        chunks = (texts.select("key", F.posexplode(self._chunks(F.col("text"))).alias("part", "text"))
                  .groupBy("key", "part").agg(F.first("text").alias("text"))
                  .withColumn("found", self._boundaries(F.col("text"))))
        in_order = Window.partitionBy("key").orderBy("part")
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cut = F.when(F.col("part") == 0, 0).otherwise(
            F.array_min(F.array_intersect(F.lag("found.tail").over(in_order), "found.head")))
        parts = (chunks.withColumn("cut", cut)
                 .withColumn("first_lost", F.min(F.when(F.col("cut").isNull(), F.col("part"))).over(so_far))
                 .withColumn("next_cut", F.lead("cut").over(in_order))
                 .withColumn("is_last", F.lead("part").over(in_order).isNull()))
        lost = F.col("first_lost").isNotNull()
        begin = F.when(lost, 0).otherwise(F.col("cut"))
        end = (F.when(F.col("is_last"), F.length("text"))
               .otherwise(self._chunk + F.when(lost, 0).otherwise(F.coalesce("next_cut", F.lit(0)))))
        return (parts.select("key", F.when(lost, F.col("first_lost") - 1).otherwise(F.col("part")).alias("piece"),
                             "part", F.col("text").substr(begin + 1, end - begin).alias("text"))
                .groupBy("key", "piece")
                .agg(F.array_join(F.sort_array(F.collect_list(F.struct("part", "text")))["text"], "").alias("text")))

    def _encode_pieces(self, pieces: DataFrame) -> DataFrame:
        """The ids of each key, from its pieces encoded wherever Spark puts them."""
        encoded = (pieces.repartition("key", "piece")
                   .select("key", "piece", self.encode_text(F.col("text")).alias("ids")))
        return encoded.groupBy("key").agg(
            F.flatten(F.sort_array(F.collect_list(F.struct("piece", "ids")))["ids"]).alias("ids"))
