"""Selecting raw text that resembles a target, by importance resampling.

Two models of hashed words and word pairs are counted, one of the target and one of the raw
text. The log ratio of their probabilities weighs each document, and adding Gumbel noise to the
weights and keeping the largest samples documents in proportion to them, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.llm.batches import follow, slices, split_words, word_hashes
from credscope.operators.ranking import global_rank


def _grams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, then of all word pairs, of ``texts``, and the text each belongs to."""
    words, starts = split_words(texts)
    hashes = word_hashes(words)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    inside = owner[1:] == owner[:-1]
    pairs = follow(hashes[:-1], hashes[1:])[inside]
    grams = (np.concatenate([hashes, pairs]) % np.uint64(buckets)).astype(np.int64)
    return grams, np.concatenate([owner, owner[1:][inside]])


def count_grams(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all of ``texts``, a table of one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_grams(part.column("text"), buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    sums = texts.toDF("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def importance_resample(docs: DataFrame, target: DataFrame, share: float, text: str = "text", buckets: int = 10_000,
                        seed: int = 0) -> DataFrame:
    """Samples ``share`` of the ``docs`` with words by how much more likely ``target`` makes their texts.

    ``target`` is a table of one column of texts. Returns the rows of ``docs`` as the column
    ``row`` with log_weight, noisy_weight (with Gumbel noise that depends on the row's values
    and ``seed``) and kept, true for the largest ones. Rows with equal values have equal
    noise and are kept or left together.

    A text that is null or has no word is like no target: its weights are null and it is never
    kept. Without any target text all weights differ by length alone. An empty table gives an empty one.
    """
    raw = count_grams(docs.select(text), buckets) + 1.0
    wanted = count_grams(target, buckets) + 1.0
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(wanted / wanted.sum()) - np.log(raw / raw.sum()))

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            grams, owner = _grams(part.column("text"), buckets)
            weights = np.bincount(owner, ratio.value[grams], minlength=part.num_rows)
            out.append(pa.array(weights, pa.float64(), mask=np.bincount(owner, minlength=part.num_rows) == 0))
        return pa.concat_arrays(out) if out else pa.array([], pa.float64())

    uniform = (F.pmod(F.xxhash64(F.lit(seed), *docs.columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = docs.select(F.struct(*docs.columns).alias("row"), weigh(F.col(text)).alias("log_weight"),
                          (-F.log(-F.log(uniform))).alias("noise"))
    noisy = weighed.select("row", "log_weight", (F.col("log_weight") + F.col("noise")).alias("noisy_weight"))
    ranked = global_rank(noisy.select("noisy_weight").where("noisy_weight is not null"), [F.desc("noisy_weight")], out="place")
    with_words = docs.where(F.col(text).rlike(r"[^\x20\x09-\x0D]")).count()
    last = ranked.where(F.col("place") == round(share * with_words)).first()
    least = last["noisy_weight"] if last else float("inf")
    return noisy.withColumn("kept", F.coalesce(F.col("noisy_weight") >= least, F.lit(False)))
