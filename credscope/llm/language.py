"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the embedded bytes of a fixed-length window; the largest
response of each goes to a softmax over the languages. The network is trained in numpy on
windows of labelled texts, and a text's language is the one that all its windows give most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.batches import SLICE_BYTES

#: The language of a text without letters.
UNDETERMINED = "und"
_BLOCK = 256


class ByteNetwork:
    """Embedding, convolutions of several widths, max pooling and softmax."""

    def __init__(self, languages: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 16,
                 embedding: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.widths = languages, widths

        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, math.sqrt(2 / shape[0]), shape).astype(np.float32)

        self.parameters = [weights(256, embedding) * np.float32(8)]
        for width in widths:
            self.parameters += [weights(width * embedding, filters), np.zeros(filters, np.float32)]
        self.parameters += [weights(len(widths) * filters, len(languages)), np.zeros(len(languages), np.float32)]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        embedded = self.parameters[0][windows]
        pooled, kept = [], []
        for k, width in enumerate(self.widths):
            filters, bias = self.parameters[1 + 2 * k : 3 + 2 * k]
            places = windows.shape[1] - width + 1
            columns = np.concatenate([embedded[:, j : j + places] for j in range(width)], axis=2)
            responses = columns @ filters
            best = responses.argmax(axis=1) if self._training else None
            pooled.append(np.maximum(responses.max(axis=1) + bias, 0))
            kept.append((columns, best))
        features = np.concatenate(pooled, axis=1)
        scores = features @ self.parameters[-2] + self.parameters[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True), features, kept

    _training = False

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        parts = [self._forward(windows[k : k + _BLOCK])[0] for k in range(0, len(windows), _BLOCK)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        chances, features, kept = self._forward(windows)
        error = chances
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.parameters[-2].T) * (features > 0)
        embedding = np.zeros_like(self.parameters[0])
        size, rows, out = embedding.shape[1], np.arange(len(labels))[:, None], []
        for k, (width, (columns, best)) in enumerate(zip(self.widths, kept, strict=True)):
            filters = self.parameters[1 + 2 * k]
            own = back[:, k * filters.shape[1] : (k + 1) * filters.shape[1]]
            # Only the place of each filter's largest response passes a gradient on.
            out += [np.einsum("nfc,nf->cf", columns[rows, best], own), own.sum(axis=0)]
            to_bytes = own[:, :, None] * filters.T[None]
            for j in range(width):
                np.add.at(embedding, windows[rows, best + j], to_bytes[:, :, j * size : (j + 1) * size])
        return [embedding, *out, features.T @ error, error.sum(axis=0)]

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int, seed: int, rate: float = 3e-3) -> None:
        """Adam over shuffled batches of 64 windows."""
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(p) for p in self.parameters] for _ in range(2))
        self._training, step, steps = True, 0, max(1, epochs * -(-len(windows) // 64))
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for k in range(0, len(order), 64):
                step += 1
                pace = rate * (1 - step / steps) * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                batch = order[k : k + 64]
                for p, g, m, v in zip(self.parameters, self._gradients(windows[batch], labels[batch]), first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= pace * m / (np.sqrt(v) + 1e-8)
        self._training = False


def _windows(texts: list[bytes], size: int) -> np.ndarray:
    """The bytes of ``texts`` in windows of ``size``, each text's last one filled up with zeros."""
    return np.frombuffer(b"".join(t.ljust(-(-max(len(t), 1) // size) * size, b"\0") for t in texts), np.uint8).reshape(-1, size)


def train_network(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 3_000,
                  window: int = 256, epochs: int = 6, seed: int = 0) -> ByteNetwork | None:
    """A network that knows the languages of ``labelled``; None if no row has a text and a language.

    It learns from one window, at a place that the text's hash chooses, of about
    ``per_language`` distinct texts of each language; this bounds what is gathered.
    """
    rows = labelled.select(F.lower(text).cast("binary").alias("bytes"), F.col(lang).alias("lang")).where(
        "length(bytes) > 0 and lang is not null")
    rows = rows.withColumn("hash", F.xxhash64(F.lit(seed), "bytes"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    draw = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "bytes"), F.greatest(F.lit(1), F.length("bytes") - window + 1)).cast("int")
    chosen = rows.where(draw < shares[F.col("lang")]).select(
        F.substring("bytes", start + 1, F.lit(window)).alias("bytes"), "lang", "hash").distinct().orderBy("hash", "lang")
    sample = chosen.limit(2 * per_language * len(counts)).toArrow()
    network = ByteNetwork(sorted(counts), seed=seed)
    labels = np.searchsorted(network.languages, sample["lang"].to_pylist())
    network.train(_windows(sample["bytes"].to_pylist(), window), labels, epochs, seed)
    return network


def identify(docs: DataFrame, network: ByteNetwork | None, text: str = "text", window: int = 256) -> Column:
    """The language of each whole text, as a struct of lang and score.

    The score is the mean probability of that language over the text's windows. A null text, one
    without letters, and every text if there is no network, is undetermined with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        known, langs, scores = shared.value, [], []
        for group in _groups(texts):
            windows = _windows(group, window)
            lengths = np.array([-(-max(len(t), 1) // window) for t in group])
            sums = np.add.reduceat(known.probabilities(windows).astype(np.float64), np.cumsum(lengths) - lengths)
            means = sums / lengths[:, None]
            langs += [known.languages[k] for k in means.argmax(axis=1)]
            scores += means.max(axis=1).clip(0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predict(F.lower(text))).otherwise(unknown)


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as bytes, in groups of a bounded size."""
    group, size = [], 0
    for value in texts.cast(pa.binary()):
        group.append(value.as_py() or b"")
        size += len(group[-1])
        if size > SLICE_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def with_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text", out: str = "identified") -> DataFrame:
    """``docs`` with the struct of ``identify`` in the column ``out``, which replaces an older one.

    All rows and other columns stay as they are; an empty table gives an empty one.
    """
    return docs.withColumn(out, identify(docs, network, text))
