"""Quality rules from how well public tokenisers fit a text.

Clean text of a language costs much the same everywhere: characters per token, the share of
tokens that fall back to bytes, and the entropy of its tokens keep within a band. Bands are
set for each language, or script where no language is known, from all documents that
pass the basic rules. A document outside any band is rejected.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.batches import coded, slices, split_words
from credscope.llm.bpe import SPLIT_PATTERN
from credscope.llm.tables import stored

SYMBOLS = "#*$%&|<>"
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Hangul", "Thai")
MEASURES = ("chars_per_token", "chars_per_piece", "byte_share", "entropy")
#: Tokens in each stretch whose entropy is measured, so that it doesn't depend on a text's length.
_STRETCH = 64

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = ", ".join([f"{c} long" for c in _COUNTS] + [f"{m} double" for m in MEASURES])


def _repeated_words(codes: np.ndarray) -> int:
    """Words in windows of three that occur twice or more."""
    if len(codes) < 4:
        return 0
    small = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    size = int(small.max()) + 1
    pairs = np.unique(small[:-2] * size + small[1:-1], return_inverse=True)[1].astype(np.int64)
    _, which, counts = np.unique(pairs * size + small[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def _entropy(tokens: np.ndarray) -> float:
    """The mean entropy, in bits, of stretches of tokens; a shorter text is one stretch.

    Tokens left over at the end are measured in the text's last stretch, which counts only for them.
    """
    size = min(_STRETCH, len(tokens))
    if not size:
        return 0.0
    rest = len(tokens) % size
    rows, weights = tokens[: len(tokens) - rest].reshape(-1, size), np.full(len(tokens) // size, size)
    if rest:
        rows, weights = np.concatenate([rows, tokens[None, -size:]]), np.append(weights, rest)
    rows = np.sort(rows, axis=1)
    first = np.ones(rows.shape, bool)
    first[:, 1:] = rows[:, 1:] != rows[:, :-1]
    starts = np.flatnonzero(first.ravel())
    runs = np.diff(np.append(starts, rows.size))
    return float(np.log2(size) - (weights[starts // size] * runs * np.log2(runs)).sum() / (size * len(tokens)))


@lru_cache(maxsize=1)
def _vocabularies(ranks: bytes, pieces: bytes) -> _Vocabularies:
    return _Vocabularies(ranks, pieces)


class _Vocabularies:
    """Encodes each distinct word once by a byte-level BPE and by pieces with byte fallback."""

    def __init__(self, ranks: bytes, pieces: bytes):
        table = {base64.b64decode(t): int(r) for t, r in (x.split() for x in ranks.splitlines() if x)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._is_byte = np.array([self._pieces.IsByte(k) for k in range(self._pieces.GetPieceSize())])

    def measure(self, texts: pa.Array) -> Iterator[tuple]:
        words, starts = split_words(texts)
        codes, distinct = coded(words)
        known = distinct.to_pylist()
        chars = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
        tokens = np.array([len(x) for x in map(self._bpe.encode_ordinary, (f" {w}" for w in known))], np.int64)
        pieces = [np.array(x, np.int64) for x in self._pieces.encode(known, num_threads=1)] if known else []
        lengths = np.array([len(x) for x in pieces], np.int64)
        flat = np.concatenate(pieces) if pieces else np.zeros(0, np.int64)
        begins = np.cumsum(lengths) - lengths
        for text, first, last in zip(texts.to_pylist(), starts[:-1], starts[1:], strict=True):
            own, text = codes[first:last], text or ""
            sizes = lengths[own]
            shift = np.repeat(begins[own] - (np.cumsum(sizes) - sizes), sizes)
            used = flat[shift + np.arange(len(shift))]
            n_chars = int(chars[own].sum())
            yield (len(own), n_chars, sum(map(text.count, SYMBOLS)), _repeated_lines(text), _repeated_words(own),
                   n_chars / max(1, int(tokens[own].sum())), n_chars / max(1, len(used)),
                   float(self._is_byte[used].mean()) if len(used) else 0.0, _entropy(used))


def measured(docs: DataFrame, ranks_path: str, pieces_path: str, text: str = "text") -> Column:
    """The counts and measures of each text, as a struct; all are 0 for a null or empty text."""
    with open(ranks_path, "rb") as ranks, open(pieces_path, "rb") as pieces:
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), pieces.read()))

    @F.arrow_udf(f"struct<{_SCHEMA.replace(' ', ': ').replace(',:', ',')}>")
    def measure(texts: pa.Array) -> pa.Array:
        vocabularies = _vocabularies(*files.value)
        rows = [row for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
                for row in vocabularies.measure(part.column("text"))]
        kinds = [pa.int64()] * len(_COUNTS) + [pa.float64()] * len(MEASURES)
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*_COUNTS, *MEASURES])

    return measure(F.col(text))


def main_script(text: Column) -> Column:
    """The script that most letters of a text have, of those in SCRIPTS; null without any."""
    counts = [F.struct(F.regexp_count(text, F.lit(rf"\p{{Is{s}}}")).alias("n"), F.lit(s).alias("script")) for s in SCRIPTS]
    most = F.array_max(F.array(*counts))
    return F.when(most["n"] > 0, most["script"])


def with_fertility(docs: DataFrame, ranks_path: str, pieces_path: str, keep: Sequence[str] = ("doc_id",),
                   text: str = "text", lang: str = "lang", width: float = 8.0) -> DataFrame:
    """The columns ``keep`` of ``docs`` with each text's counts, measures and verdict.

    base_failed holds for texts of under 50 words and those of which over half the words stand
    in repeated windows of three. The other texts of a language, or of a script where ``lang`` is
    null, set a band for each measure: the median, and ``width`` times the distance of the
    quartiles from it, or 5% of the median if that is more. kept tells whether a text passes the
    basic rules and lies in every band. A null text has no words, and fails.
    """
    group = F.coalesce(F.col(lang), F.when(F.col(lang).isNull(), main_script(F.col(text))), F.lit(""))
    rows = stored(docs.select(F.struct(*keep).alias("row"), group.alias("kind"), measured(docs, ranks_path, pieces_path, text).alias("m"))
                  .select("row", "kind", "m.*")
                  .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    quartiles = rows.where("not base_failed").groupBy("kind").agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"{m}_q") for m in MEASURES])

    def inside(measure: str) -> Column:
        low, middle, high = (F.col(f"{measure}_q")[k] for k in range(3))
        least = 0.05 * middle + 0.005
        return F.col(measure).between(middle - F.greatest(width * (middle - low), least),
                                      middle + F.greatest(width * (high - middle), least))

    verdict = ~F.col("base_failed")
    for measure in MEASURES:
        verdict &= F.coalesce(inside(measure), F.lit(False))
    return (rows.join(stored(quartiles), "kind", "left")
            .select("row.*", *_COUNTS, "base_failed", verdict.alias("kept"), "kind", *MEASURES))
