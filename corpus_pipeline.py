"""From raw documents to token ids, in stages whose results are written as Parquet.

Each stage takes (spark, docs, data_dir) and returns a table; all but the last return the
columns of the documents.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.llm import bpe, language, mixing, ngram_join, surrogates
from credscope.session import scratch_dir

#: Texts whose language is less certain than this have no language to speak of.
LEAST_SCORE = 0.3


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents in no language: without text, without letters, or with a hopeless score.

    If no document has a language to learn from, all those with letters stay.
    """
    network = language.train_network(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, network)
    rows = docs.select(F.struct(*docs.columns).alias("row"), found.alias("found"))
    in_language = (F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_SCORE)
    return rows.where(in_language).select("row.*")


def deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word sequences."""
    return ngram_join.without_similar(docs)


def pseudonymous(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by surrogates; the key comes from SURROGATE_KEY."""
    return surrogates.with_surrogates(docs, os.environ.get("SURROGATE_KEY", "corpus"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mixes as many words as there are, with the sources at their target weights."""
    return mixing.mixed(docs, share=1.0)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    codec = bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return codec.encode(docs).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language ID", identified),
    ("n-gram Jaccard join", deduplicated),
    ("surrogates", pseudonymous),
    ("source mixing", mixed),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents of ``data_dir`` and returns the last one's table."""
    folder = scratch_dir(spark, f"llm/{uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
