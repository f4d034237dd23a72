"""Jobs over the tables of a data folder, with production parameters."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.llm import bpe, fertility, filter_audit, language, mixing, ngram_join, projection_forest, ranked_search, resampling, surrogates, token_files, url_filter
from credscope.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document, decodes the ids, and returns digests of both."""
    codec = bpe.ByteBpe(spark, _vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = codec.encode(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold."""
    path = scratch_dir(spark, f"llm/{uuid4().hex}")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix to target weights takes from each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that a third of them never trained."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    network = language.train_network(docs.where(~held_out))
    return language.with_language(docs, network).select(
        "doc_id", held_out.alias("held_out"), F.col("identified.lang").alias("lang_pred"), "identified.score")


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic counts and tokeniser fertility of every document, and whether the rules keep it."""
    return fertility.with_fertility(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"),
                                    _vocabulary("piece_bpe_32k.model"))


def target_like_documents(spark: SparkSession, data_dir: str, target_rows: int = 20_000) -> DataFrame:
    """Samples documents that resemble those labelled as good.

    The model of good text learns from ``target_rows`` labelled documents at most; the sample
    is the share of all documents with words that good ones have among the labelled.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where("quality is not null and doc_id is not null")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(target_rows)
    target = docs.join(F.broadcast(good), "doc_id", "left_semi").select("text")
    return resampling.importance_resample(docs, target, share).select("row.doc_id", "log_weight", "noisy_weight", "kept")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word sequences."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return projection_forest.similar_vectors(_table(spark, data_dir, "embeddings"))


def private_data_replaced(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for the personal data in them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key, count="n_replaced")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters interact on the documents of each language, in every order."""
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    flagged = filter_audit.text_filters(docs).join(labels, "doc_id", "left")
    return filter_audit.filter_interactions(flagged, lost=("good", "toxic"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most, by their terms."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


#: Which hosts and paths to crawl, until the trees of the address filter know better.
CRAWL_RULES = (
    url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"), url_filter.Rule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or by likeness to those with a rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), CRAWL_RULES).drop("url")
