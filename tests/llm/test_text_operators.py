"""Operators on texts against brute force, exact round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from credscope.llm import bpe, fertility, language, mixing, ngram_join, resampling, surrogates, token_files

ODD_TEXTS = [None, "", " ", "\n\n  a", "it's  100%\t\r\nfine", "ab" * 90, "é ü ß 中文 😀 \xa0x", "same text", "same text", " \n" * 70 + "end"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k if k != 3 else None, t, "s", "extra") for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string")


def test_bpe_equals_whole_text_encoding(spark, odd_docs):
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in file)}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    texts = ODD_TEXTS + ["".join(random.choice(["a", "Bc", " ", "  ", "\n", "'re", "7", "!?", "é"]) for _ in range(150)) for _ in range(60)]
    # Tiny chunks, so that most texts are cut, and some chunks never meet.
    codec = bpe.ByteBpe(spark, vocabulary("byte_bpe_multi_50k.tiktoken"), chunk_chars=40, overlap_chars=20)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = codec.encode(docs).withColumn("bytes", codec.decode(F.col("ids"))).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.ids == whole.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.bytes) == (texts[row.doc_id] or "").encode()
    assert codec.encode(odd_docs).columns == ["doc_id", "text", "source", "row", "ids"]
    assert codec.encode(docs.limit(0)).count() == 0


def test_elias_fano_selects_every_number():
    rng = np.random.default_rng(0)
    for numbers in ([], [0], [5, 5, 5], np.sort(rng.integers(0, 10**7, 2000)), np.arange(700), [0] * 600 + [10**12]):
        packed = token_files.EliasFano.frombytes(memoryview(token_files.EliasFano.of(np.array(numbers, np.int64)).tobytes()))
        assert packed.all().tolist() == list(numbers)
        assert [packed.select(k) for k in range(len(numbers))] == list(numbers)


def test_token_files_hold_all_documents_in_order(spark, odd_docs, scratch_dir):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    token_files.write_token_files(odd_docs, f"{scratch_dir}/files", vocabulary("word_bpe_49k.json"), end_id=1, block_ids=20)
    found = token_files.read_token_files(spark, f"{scratch_dir}/files").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 0, 1, 2, 4, 5, 6, 7, 8, 9]
    start = 0
    for row in found:
        ids = tokenizer.encode(ODD_TEXTS[3 if row.doc_id is None else row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(odd_docs.limit(0), f"{scratch_dir}/none", vocabulary("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def all_pairs(texts, width, percent):
    """The texts' sets of n-grams, and the smallest index that links reach from each."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return sets, group


def test_similar_documents_equal_all_pairs(spark):
    random.seed(3)
    base = [f"w{random.randrange(400)}" for _ in range(60)]
    texts = [None, "", "one two", "One  two"]
    for k in range(60):
        words = base[:] if k % 2 else [f"w{random.randrange(400)}" for _ in range(60)]
        for _ in range(k % 5):
            words[random.randrange(60)] = f"x{random.randrange(50)}"
        texts += [" ".join(words)] * (1 + k % 3)
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in ngram_join.similar_documents(docs, words=3, percent=70).collect()}
    sets, group = all_pairs(texts, 3, 70)
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    kept = ngram_join.without_similar(docs.unionByName(docs), words=3, percent=70)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert ngram_join.without_similar(docs.limit(0)).count() == 0


def test_long_texts_around_the_threshold(spark):
    random.seed(4)
    texts = []
    for _ in range(3):
        base = [f"w{random.randrange(90)}" for _ in range(3_000)]
        # Each change costs up to five n-grams, so some 66 of them reach the threshold.
        for changes in (0, 62, 66, 70, 74, 400):
            words = base[:]
            for at in random.sample(range(3_000), changes):
                words[at] = f"x{at}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    _, group = all_pairs(texts, 5, 80)
    assert [found[k] for k in range(len(texts))] == group
    assert 3 < len(set(group)) < len(texts)


def test_surrogates_keep_format_and_identity(spark):
    texts = ["Mr. John Smith, john@corp.com or +1 (017) 555-7713", "+1 017 555 7713, JOHN@CORP.COM, Mr Smith", None, "plain 3.14", "10.1.2.3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, null, plain, address = [r.text for r in surrogates.with_surrogates(docs, "key", count="n").orderBy("doc_id").collect()]
    assert null is None and plain == texts[3] and address != texts[4]
    for private in ("John", "Smith", "john", "555-7713"):
        assert private not in a and private.upper() not in b
    name, mail = a.split(",")[0].split(" "), a.split(" ")[3]
    assert name[0] == "Mr." and b.endswith(f"Mr {name[2]}") and mail.upper() in b
    assert "".join(filter(str.isdigit, a.split(" or ")[1])) == "".join(filter(str.isdigit, b.split(",")[0]))
    assert surrogates.with_surrogates(docs.limit(0), "key").columns == docs.columns


def test_surrogates_replace_whole_names_and_later_mentions(spark):
    # Made-up people.
    texts = ["Mr John Smith called. Smith said SMITH's car is John's. Smithy stayed, so did the Smith-led team.",
             "Mr John Paul Smith-Jones and Mrs O'Neil left; Jones, O'Neil and Paul came back.",
             "Dr Anna Berg wrote to a@b.org. Berg and Anna waited.", "Frau Prof. Dr. Eva von Stein, dann Stein.",
             "Smith and Berg are words here, 10.1.2.3", "Господин Иван Петров. Петров ушёл."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = surrogates.with_surrogates(docs, "key", count="n").orderBy("doc_id").collect()
    a, b, c, d, e, f = [r.text for r in rows]
    john, smith = a.split()[1:3]
    assert a == f"Mr {john} {smith} called. {smith} said {smith.upper()}'s car is {john}'s. Smithy stayed, so did the {smith}-led team."
    paul, jones = b.split()[2], b.split()[3].split("-")[1]
    neil = b.split()[6]
    assert b == f"Mr {john} {paul} {smith}-{jones} and Mrs {neil} left; {jones}, {neil} and {paul} came back."
    anna, berg = c.split()[1:3]
    assert c.startswith(f"Dr {anna} {berg} wrote to ") and c.endswith(f". {berg} and {anna} waited.") and "a@b.org" not in c
    eva, stein = d.split()[3], d.split()[5].strip(",")
    assert d == f"Frau Prof. Dr. {eva} von {stein}, dann {stein}."
    assert e.startswith("Smith and Berg are words here, ") and [r.n for r in rows][2:5] == [5, 3, 1]
    ivan, petrov = f.split()[1], f.split()[2].strip(".")
    assert f == f"Господин {ivan} {petrov}. {petrov} ушёл."
    new = {john, smith, paul, jones, neil, anna, berg, eva, stein, ivan, petrov}
    assert len(new) == 11 and not new & set(" ".join(texts).replace(",", " ").replace(".", " ").replace("-", " ").split())


def test_surrogates_are_distinct(spark):
    # So many numbers of the shortest kind that first choices collide.
    numbers = [f"{k:03d}-{k % 97:02d}-{k:04d}" for k in range(900)]
    docs = spark.createDataFrame([(k, n) for k, n in enumerate(numbers)], "doc_id long, text string")
    found = {r.text for r in surrogates.with_surrogates(docs, "key").collect()}
    assert len(found) == len(numbers) and not found & set(numbers)


def test_mix_reaches_targets(spark, odd_docs):
    rows = [(k, "w " * (1 + k % 7), f"s{k % 4}" if k % 5 else None) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).groupBy("row.source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(abs(r.taken - r.target) <= 7 and r.most <= 2 and r.target <= 2 * r["size"] for r in found)
    assert mixing.mixed(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_language_network_on_held_out_texts(spark):
    random.seed(4)
    words = {"aa": ["kato", "miru", "sola"], "bb": ["strand", "krieg", "wolf"]}
    rows = [(k, " ".join(random.choices(words[lang], k=30)), lang) for k, lang in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    network = language.train_network(docs.where("doc_id < 200"), per_language=80)
    found = language.with_language(docs.where("doc_id >= 200"), network).collect()
    known = [r for r in found if r.doc_id < 900]
    assert np.mean([r.identified.lang == r.lang for r in known]) >= 0.95
    assert all(r.identified.lang == "und" and r.identified.score == 0 for r in found if r.doc_id >= 900)
    assert language.train_network(docs.limit(0)) is None


def test_language_network_learns_from_distinct_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language.ByteNetwork, "train", lambda self, windows, labels, *rest: seen.append((windows, labels)))
    rows = [("kato miru", "aa")] * 600 + [(f"sola {k}", "aa") for k in range(20)] + [(f"wolf {k}", "bb") for k in range(20)]
    language.train_network(spark.createDataFrame(rows, "text string, lang string"), per_language=30)
    windows, labels = seen[0]
    assert len(np.unique(windows, axis=0)) == len(windows) == 41 and np.bincount(labels).tolist() == [21, 20]


def test_documents_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(0, "some words", None), (1, "12 !", None), (2, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()] == [0]


def test_fertility_rejects_misfits(spark):
    random.seed(5)
    words = "the house of water and stone stands near a river where people live and work every day".split()
    clean = [" ".join(random.sample(words, 17) + random.choices(words, k=60)) for _ in range(80)]
    odd = " ".join(f"{random.choice('ЖЩЮ')}%{random.randrange(10**6)}" for _ in range(80))
    docs = spark.createDataFrame([*[(k, t, "en") for k, t in enumerate(clean)], (100, odd, "en"), (101, None, None), (102, "a b c a b c", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in fertility.with_fertility(
        docs, vocabulary("byte_bpe_multi_50k.tiktoken"), vocabulary("piece_bpe_32k.model")).collect()}
    assert sum(found[k].kept for k in range(80)) >= 76
    assert not found[100].kept and not found[100].base_failed
    assert found[101].base_failed and found[101].n_words == 0
    assert (found[102].n_repeat_words, found[102].word_chars) == (6, 6)


def test_entropy_covers_the_end_of_a_text():
    varied, junk = np.arange(64), np.full(63, 7)
    last = -(63 * np.log2(63 / 64) + np.log2(1 / 64)) / 64
    assert fertility._entropy(np.concatenate([varied, junk])) == pytest.approx((64 * 6 + 63 * last) / 127)
    assert fertility._entropy(np.concatenate([varied, varied])) == pytest.approx(6)
    assert fertility._entropy(varied[:8]) == pytest.approx(3)


def test_resampling_prefers_the_target(spark):
    random.seed(6)
    good, bad = ["sun", "moon", "star"], ["buy", "now", "cheap"]
    rows = [(k, " ".join(random.choices(good if k % 2 else bad, k=40))) for k in range(200)] + [(500, None), (501, ""), (502, " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.where("doc_id % 2 = 1 and doc_id < 60").select("text")
    found = resampling.importance_resample(docs, target, share=0.45).collect()
    kept = [r.row.doc_id for r in found if r.kept]
    assert len(found) == 203 and len(kept) == 90 and all(k % 2 and k < 500 for k in kept)
    # Only texts without words have no weight, whatever is sampled.
    assert {r.row.doc_id for r in found if r.log_weight is None} == {500, 501, 502}
    everything = resampling.importance_resample(docs, target, share=1.0)
    assert everything.where("kept").count() == 200
    assert resampling.importance_resample(docs.limit(0), target, share=1.0).count() == 0


def test_weights_equal_those_of_plain_counts(spark):
    # Made-up texts; so many buckets that no two n-grams share one.
    texts, wanted = ["a b a", "b c", "a", "a"], ["a b", "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    buckets = 1 << 16

    def grams(text: str) -> list[tuple]:
        words = text.split()
        return [*zip(words), *zip(words, words[1:])]

    def log_share(gram: tuple, corpus: list[str]) -> float:
        found = [g for t in corpus for g in grams(t)]
        return np.log((found.count(gram) + 1) / (len(found) + buckets))

    rows = resampling.importance_resample(docs, spark.createDataFrame([(t,) for t in wanted], "text string"), 0.5, buckets=buckets).collect()
    for r in rows:
        assert r.log_weight == pytest.approx(sum(log_share(g, wanted) - log_share(g, texts) for g in grams(r.row.text)))
