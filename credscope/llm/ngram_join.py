"""Groups of documents whose sets of word n-grams have a Jaccard similarity over a threshold.

Every set is ordered by rarity, rare n-grams first. Two similar sets share an n-gram in their
first few, their prefixes, so only documents that share one there are compared, and only if
their sizes, the positions of the shared n-gram and the make-up of both sets allow the
similarity. What is left is verified once per pair on the whole sets.

Documents with equal sets count as one. So that a large group of near copies doesn't give all
its pairs, each n-gram first links its documents to one of them; after that, only documents
that are still in different groups are compared. The groups are the same as with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credscope.llm.batches import frugal, shingles, slices
from credscope.llm.graphs import connected_components
from credscope.llm.tables import stored

#: The number of common n-grams whose counts tasks look up; the others count as rare. It bounds
#: what is broadcast (16 bytes each) and affects only how many candidates there are.
COMMON = 500_000
#: N-grams that a task counts at a time. One that is seen once among them isn't reported.
_COUNTED = 4_000_000
#: Bits of the hash that divide each set into parts, to bound the difference of two sets. Sets of
#: unrelated texts are told apart by 64 parts up to some 3,000 n-grams.
_PART_BITS = 6
#: Sets of more n-grams are also divided finely, which tells them apart up to some 50,000.
_LONG, _FINE_BITS = 1_000, 10


def _part_sizes(own: np.ndarray, bits: int) -> np.ndarray:
    """How many n-grams each of the parts holds that the first bits of the hash divide the set into."""
    sizes = np.bincount((own >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    # Cut to the type's range, differences only get smaller, so bounds on them still hold.
    return np.minimum(sizes, np.iinfo(np.int16).max).astype(np.int16)


class _Sets:
    """Gives each text its set and the set's key, and tells whether this task has had it before."""

    def __init__(self, width: int):
        self._width, self._seen = width, set()

    def of(self, texts: pa.Array) -> list[tuple[np.ndarray, int | None, bool]]:
        out = []
        for own in shingles(texts, self._width):
            key = np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).astype(np.int64).item() if len(own) else None
            out.append((own, key, key is not None and key not in self._seen))
            self._seen.add(key)
        return out


def _common_ngrams(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of all texts, ascending by hash, and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held, size = _Sets(width), [], 0

        def repeated() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[counts > 1].view(np.int64)), pa.array(counts[counts > 1])],
                                              ["ngram", "count"])

        for batch in batches:
            for part in slices(batch, "text"):
                held += [own for own, _, is_new in sets.of(part.column("text")) if is_new]
                size = sum(map(len, held))
                if size > _COUNTED:
                    yield repeated()
                    held = []
        if held:
            yield repeated()

    counts = texts.mapInArrow(frugal(count), "ngram long, count long").groupBy("ngram").agg(F.sum("count").alias("count"))
    top = counts.orderBy(F.desc("count"), "ngram").limit(COMMON).toArrow()
    ngrams = top["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], top["count"].to_numpy()[order]


def _signed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Adds to ``docs`` (row, text) each set's key, size, parts, fine parts and prefix, without the text.

    Only the first document of a task that has some set carries its prefix.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_ngrams(docs.select("text"), width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Sets(width)
        known, counts = common.value
        for batch in batches:
            for part in slices(batch, "text"):
                keys, sizes, parts, fine, prefixes = [], [], [], [], []
                for own, key, is_new in sets.of(part.column("text")):
                    keys.append(key)
                    sizes.append(len(own))
                    if not is_new:
                        parts.append(None)
                        fine.append(None)
                        prefixes.append(None)
                        continue
                    at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                    seen = np.where(known[at] == own, counts[at], 1) if len(known) else np.ones(len(own), np.int64)
                    first = len(own) - -(-percent * len(own) // 100) + 1
                    prefixes.append(own[np.argsort(seen, kind="stable")[:first]].view(np.int64))
                    parts.append(_part_sizes(own, _PART_BITS))
                    fine.append(_part_sizes(own, _FINE_BITS) if len(own) > _LONG else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(parts, pa.list_(pa.int16())), pa.array(fine, pa.list_(pa.int16())),
                     pa.array(prefixes, pa.list_(pa.int64()))], ["row", "set_key", "n", "parts", "fine", "prefix"])

    row = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(frugal(sign), f"row {row}, set_key long, n int, parts array<smallint>, fine array<smallint>, prefix array<long>")


def _sets_of(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The whole sets (set_key, ngrams) of the texts whose digest is in ``wanted``."""

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in batches:
            digests = batch.column("digest").to_pylist()
            yield batch.filter(pa.array([d not in seen and not seen.add(d) for d in digests], pa.bool_()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Sets(width)
        for batch in batches:
            for part in slices(batch, "text"):
                found = sets.of(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for _, k, _ in found], pa.int64()), pa.array([s.view(np.int64) for s, _, _ in found],
                                                                              pa.list_(pa.int64()))], ["set_key", "ngrams"])

    # Each task passes a text on once, so that copies don't meet in one place.
    chosen = (texts.mapInArrow(frugal(once), "digest string, text string").join(wanted, "digest", "left_semi")
              .groupBy("digest").agg(F.first("text").alias("text")))
    return chosen.mapInArrow(frugal(build), "set_key long, ngrams array<long>")


def _least_difference(a: str, b: str) -> Column:
    """By how many n-grams two sets differ at least, given the sizes of their parts."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)


def _needed(a: str, b: str, percent: int) -> Column:
    """How many n-grams sets of two sizes must share to be similar enough."""
    return F.ceil(F.lit(percent) * (F.col(a) + F.col(b)) / F.lit(100 + percent) - F.lit(1e-9))


def _can_match(percent: int) -> Column:
    """Whether the sets a and b that share an n-gram of their prefixes can be similar enough.

    By length: the smaller set must be large enough. By position: if this is the first shared
    n-gram, what follows it must hold the rest of the overlap. By parts: the sets differ at
    least by the differences of their parts' sizes.
    """
    needed = _needed("a.n", "b.n", percent)
    return ((100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
            & (F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) >= needed)
            & (_least_difference("a.parts", "b.parts") <= F.col("a.n") + F.col("b.n") - 2 * needed))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("a.set_key", "b.set_key").alias("x"), F.greatest("a.set_key", "b.set_key").alias("y")).distinct()


def _finely_alike(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those of long sets that their fine parts tell apart."""
    x, y = (known.select(F.col("set_key").alias(k), F.col("n").alias(f"{k}_n"), F.col("fine").alias(f"{k}_fine")) for k in "xy")
    apart = _least_difference("x_fine", "y_fine") > F.col("x_n") + F.col("y_n") - 2 * _needed("x_n", "y_n", percent)
    return pairs.join(x, "x").join(y, "y").where(~F.coalesce(apart, F.lit(False))).select("x", "y")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough. Only the sets of these pairs are shuffled."""
    sets = sets.join(pairs.select(F.explode(F.array("x", "y")).alias("set_key")), "set_key", "left_semi")
    left = sets.select(F.col("set_key").alias("x"), F.col("ngrams").alias("xs"))
    right = sets.select(F.col("set_key").alias("y"), F.col("ngrams").alias("ys"))
    shared = pairs.join(left, "x").join(right, "y").select(
        "x", "y", F.size(F.array_intersect("xs", "ys")).alias("both"), (F.size("xs") + F.size("ys")).alias("sum"))
    return shared.where(F.lit(100) * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("x", "y")


def _links(signed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets that give the same groups as all pairs of similar sets."""
    prefixes = signed.where("prefix is not null")
    by_ngram = Window.partitionBy("ngram")
    by_size = by_ngram.orderBy("n")
    # If neither the next smaller nor the next larger set is near enough in size, none is.
    has_near_size = ((100 * F.col("smaller") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("larger")))
    placed = (prefixes.select("set_key", "n", F.posexplode("prefix").alias("place", "ngram"))
              .select("*", F.lag("n").over(by_size).alias("smaller"), F.lead("n").over(by_size).alias("larger"))
              .where(has_near_size).drop("smaller", "larger")
              .select("*", F.min("set_key").over(by_ngram).alias("low"), F.max("set_key").over(by_ngram).alias("high"),
                      F.min(F.struct("place", "set_key")).over(by_ngram)["set_key"].alias("hub"))
              .where("low <> high").drop("low", "high").distinct())
    about = prefixes.groupBy("set_key").agg(F.first("parts").alias("parts"), F.first("row.digest").alias("digest"),
                                            F.first("n").alias("n"), F.first("fine").alias("fine"))
    candidates = stored(placed.join(about.select("set_key", "parts"), "set_key"))
    same_ngram = (F.col("a.ngram") == F.col("b.ngram")) & (F.col("a.set_key") != F.col("b.set_key"))
    shared = stored(candidates.alias("a").join(candidates.alias("b"), same_ngram & _can_match(percent), "left_semi"))
    known = stored(about.join(shared, "set_key", "left_semi").select("set_key", "n", "fine", "digest"))
    sets = stored(_sets_of(texts, known.select("digest"), width))

    hubs = shared.where("set_key = hub").drop("hub")
    to_hub = stored(_pairs(shared.alias("a").join(hubs.alias("b"), same_ngram & _can_match(percent))))
    first = stored(_verified(stored(_finely_alike(to_hub, known, percent)), sets, percent))

    groups = connected_components(first).withColumnRenamed("node", "set_key")
    grouped = shared.join(groups, "set_key", "left").withColumn("grp", F.coalesce("component", "set_key"))
    apart = stored(grouped.select("*", F.min("grp").over(by_ngram).alias("low"), F.max("grp").over(by_ngram).alias("high"))
                   .where("low <> high").select("ngram", "set_key", "n", "place", "parts", "grp"))
    rest = _pairs(apart.alias("a").join(apart.alias("b"), same_ngram & (F.col("a.set_key") < F.col("b.set_key"))
                                        & (F.col("a.grp") != F.col("b.grp")) & _can_match(percent)))
    return first.unionByName(_verified(stored(_finely_alike(rest.join(to_hub, ["x", "y"], "left_anti"), known, percent)), sets, percent))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The group of each document: the documents reached by links of ``percent`` similarity or more.

    A text's words are the runs of characters other than ASCII white space, with A-Z in lower
    case; its set holds its distinct sequences of ``words`` words, or its whole sequence if it is
    shorter. Returns doc_id, n_shingles (the size of the set), set_key (equal for equal sets) and
    component_id, the smallest id in the group.

    A document without words, or with a null text, has an empty set, a null set_key, and its own
    id as component. A null id is never the smallest while the group has another. Rows with
    the same id are separate documents. Sets are told apart by 64-bit hashes of their n-grams.
    """
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = docs.select(F.col(doc_id).alias("doc_id"), lower.alias("text")).withColumn("digest", F.md5(F.col("text").cast("binary")))
    signed = stored(_signed(texts.select(F.struct("doc_id", "digest").alias("row"), "text"), words, percent))
    links = _links(signed, texts.where("digest is not null").select("digest", "text"), words, percent)
    groups = connected_components(links).withColumnRenamed("node", "set_key")
    smallest = (signed.where("set_key is not null").groupBy("set_key").agg(F.min("row.doc_id").alias("first_id"))
                .join(groups, "set_key", "left").withColumn("grp", F.coalesce("component", "set_key")))
    named = smallest.join(smallest.groupBy("grp").agg(F.min("first_id").alias("component_id")), "grp")
    return (signed.join(named.select("set_key", "component_id"), "set_key", "left")
            .select("row.doc_id", F.col("n").cast("long").alias("n_shingles"), "set_key",
                    F.when(F.col("set_key").isNull(), F.col("row.doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def without_similar(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of ``similar_documents``, the one with the smallest id.

    Documents without words are groups of their own and stay. Rows that repeat an id and its
    text stay once. A null id comes last. Columns and their order stay as they are.
    """
    identity = F.sha2(F.concat_ws(" ", F.coalesce(F.col(doc_id).cast("string"), F.lit("-")), text).cast("binary"), 256)
    order = F.struct(F.col(doc_id).isNull().alias("is_null"), F.col(doc_id).alias("id"), identity.alias("identity"))
    groups = similar_documents(docs.select(order.alias("order"), F.col(text).alias("text")), words, percent, "order")
    first = stored(groups.select("component_id.identity").distinct())
    rows = docs.select(identity.alias("identity"), F.struct(*docs.columns).alias("row"))
    return rows.join(first, "identity", "left_semi").dropDuplicates(["identity"]).select("row.*")
