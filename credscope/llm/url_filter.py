"""Judges web addresses by rules for hosts and paths, and elsewhere by boosted trees.

The trees see only what an address looks like: its length, depth, digits, entropy,
parameters, and how often labelled addresses with the same host suffix or file ending were
blocked. They learn from addresses whose verdict is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.tables import stored
from credscope.session import materialize

ALLOW, BLOCK = "allow", "block"
#: Labelled addresses of each verdict that the trees learn from at most.
TRAINING_URLS = 20_000
#: Addresses that the overall share of blocked ones counts for in the share of each suffix.
_PRIOR = 20

_SHAPE = ("length", "host_length", "host_depth", "path_depth", "longest_segment", "digit_ratio", "hyphens",
          "parameters", "entropy", "path_entropy")
_SUFFIXES = ("host_suffix", "file_ending")
FEATURES = (*_SHAPE, *(f"{s}_blocked" for s in _SUFFIXES))


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """From behind the first '://' up to '/', '?' or '#', with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to '?' or '#'; empty without '://'."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none fits.

    Of rules of one length, the one with the longer host wins. Two verdicts for one rule are an error.
    """
    known = {r.host + r.path: r for r in rules}
    if any(known[r.host + r.path] != r for r in rules):
        raise ValueError("a rule has two verdicts")
    ordered = sorted(known.values(), key=lambda r: (-len(r.host + r.path), -len(r.host), r.host))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _entropy(text: Column) -> Column:
    """Bits per character of ``text``; 0 if it is empty."""
    size = F.length(text)

    def bits(total: Column, character: Column) -> Column:
        share = (size - F.length(F.replace(text, character, F.lit("")))) / size
        return total - share * F.log2(share)

    return F.when(size > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), bits)).otherwise(0.0)


def _with_shape(urls: DataFrame) -> DataFrame:
    """Adds the lexical features, the host's suffix and the path's file ending to ``urls`` (url, host, path)."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return urls.select(
        "*", F.length(url).alias("length"), F.length(host).alias("host_length"), F.size(F.split(host, r"\.")).alias("host_depth"),
        F.size(segments).alias("path_depth"), F.coalesce(F.array_max(F.transform(segments, F.length)), F.lit(0)).alias("longest_segment"),
        (F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        F.regexp_count(host, F.lit("-")).alias("hyphens"), F.regexp_count(query, F.lit("[^&]+")).alias("parameters"),
        _entropy(host).alias("entropy"), _entropy(path).alias("path_entropy"),
        F.substring_index(host, ".", -1).alias("host_suffix"), F.regexp_extract(path, r"\.([^./]*)\z", 1).alias("file_ending"))


class UrlTrees:
    """Boosted trees over the features of addresses, with the suffix shares they were trained with."""

    def __init__(self, model: GBTClassificationModel | None, shares: dict[str, DataFrame], overall: float):
        self.model, self._shares, self.overall = model, shares, overall

    def with_features(self, urls: DataFrame) -> DataFrame:
        out = _with_shape(urls)
        for suffix, shares in self._shares.items():
            # There are no more suffixes than training addresses.
            out = out.join(F.broadcast(shares), suffix, "left").withColumn(
                f"{suffix}_blocked", F.coalesce(f"{suffix}_blocked", F.lit(self.overall)))
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(out)

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with columns url, host and path) and the probability ``score`` that each is to be blocked."""
        if self.model is None:
            return urls.withColumn("score", F.lit(self.overall))
        scored = self.model.transform(self.with_features(urls))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("score"))


def train_url_trees(labelled: DataFrame, limit: int = TRAINING_URLS, rounds: int = 20, depth: int = 4, seed: int = 42) -> UrlTrees:
    """Trees trained on ``labelled`` (url, host, path, verdict).

    They learn from ``limit`` distinct addresses of each verdict, drawn by hash, so neither copies
    nor hosts with many pages weigh more. Null addresses and verdicts are left out. With one
    verdict only, all addresses get that one; with none, all are allowed.
    """
    known = labelled.where(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)).groupBy("url").agg(
        F.first("host").alias("host"), F.first("path").alias("path"), F.max((F.col("verdict") == BLOCK).cast("int")).alias("label"))
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("url"), "url").limit(limit) for label in (0, 1)]
    sample = stored(drawn[0].unionByName(drawn[1]))
    rows, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    overall = blocked / rows if rows else 0.0
    if blocked in (0, rows):
        return UrlTrees(None, {}, overall)
    shaped = _with_shape(sample)
    shares = {suffix: stored(shaped.groupBy(suffix).agg(((F.sum("label") + _PRIOR * overall) / (F.count("*") + _PRIOR)).alias(f"{suffix}_blocked")))
              for suffix in _SUFFIXES}
    trees = UrlTrees(None, shares, overall)
    # In a fixed order, as the trees' bins come from a sample by position.
    data = (trees.with_features(sample).select("url", "features", "label").repartition(1 + rows // 10_000, "url")
            .sortWithinPartitions("url").select("features", "label"))
    trees.model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=depth, stepSize=0.2,
                                minInstancesPerNode=10, seed=seed).fit(materialize(data))
    return trees


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", labelled: DataFrame | None = None) -> DataFrame:
    """Adds host, path, rule, score and verdict to ``pages``; older columns of these names are replaced.

    The longest fitting rule decides. Where none fits, the trees do: they block what is more
    likely blocked than not. They are trained on ``labelled`` (url, verdict) or, without it,
    on the addresses that the rules decide. Repeated rows stay, and an address that is null or
    has no '://' has an empty host and path. An empty table gives an empty one.
    """
    others = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "score", "verdict")]

    def parsed(table: DataFrame, *columns: Column) -> DataFrame:
        return table.select(F.col(url).alias("url"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), *columns)

    ruled = parsed(pages, F.struct(*others).alias("page")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = (ruled.select("url", "host", "path", "found.verdict") if labelled is None
             else parsed(labelled.withColumnRenamed("url", url), F.col("verdict")))
    judged = train_url_trees(known).blocked(ruled)
    return judged.select("page.*", "host", "path", "found.rule", "score", F.coalesce(
        "found.verdict", F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"))
