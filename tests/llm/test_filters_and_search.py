"""The filter audit, the address filter and ranked search against brute force. All texts and addresses are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from credscope.llm import filter_audit, queries, ranked_search, reference_sql, term_matrix, url_filter
from credscope.llm.ball_tree import BallTree, SparseRows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(count: int, seed: int) -> list[str | None]:
    random.seed(seed)
    words = [*"abcdefghij", "Ab", "É", "éa", "x|y", "100%", "中文", "B-c"]
    texts = [" ".join(random.choices(words, [2 ** (-k / 4) for k in range(len(words))], k=random.randrange(40))) for _ in range(count)]
    return texts + [None, "", " \t\n", "b" * 3000, "same b", "same b", "same b", "ONLY CAPITALS"]


def equals_sql(spark, found, sql: str, data_dir: str) -> None:
    con = duckdb.connect()
    for table in ("documents", "labels", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("bits", [64, 8])
def test_matrix_holds_every_count(spark, bits):
    texts = made_up_texts(50, 1)
    docs = spark.createDataFrame([(k, t, k * 2, "x") for k, t in enumerate(texts)], "doc_id long, text string, row int, counts string").repartition(3)
    matrix, dictionary = term_matrix.term_matrix(docs, bits=bits)
    names = {r.term: r.word for r in dictionary.collect()}
    assert len(names) == len(set(names.values())) == len({w for t in texts for w in WORD.findall(t or "")})
    seen = {r.row.doc_id: {names[t]: n for t, n in zip(r.terms, r.counts, strict=True)} for r in matrix.collect()}
    assert seen == {k: dict(Counter(WORD.findall(t or ""))) for k, t in enumerate(texts)}
    assert {tuple(r.row)[1:] for r in matrix.collect()} == {(2 * k, "x") for k in range(len(texts))}
    assert [t.count() for t in term_matrix.term_matrix(docs.limit(0))] == [0, 0]


def test_audit_of_all_orders(spark):
    texts = made_up_texts(60, 2)
    parts = [random.choice(["p", "q", None]) for _ in texts]
    docs = spark.createDataFrame([(k, t, p, k % 3 == 0, "clash") for k, (t, p) in enumerate(zip(texts, parts, strict=True))],
                                 "doc_id long, text string, part string, good boolean, a string")
    flagged = filter_audit.text_filters(docs, min_words=12)
    assert filter_audit.filter_interactions(flagged.limit(0)).count() == 0

    fails = []
    for k, text in enumerate(texts):
        text, words = text or "", WORD.findall(text or "")
        flags = [len(words) < 12, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search("[#$%&*|]", text)), text in [t or "" for t in texts[:k]]]
        fails.append({f for f, failed in zip("ABCDE", flags, strict=True) if failed})
    assert {r.doc_id: {f for f in "ABCDE" if r[f]} for r in flagged.collect()} == dict(enumerate(fails))

    expected, shapley = {}, Counter()
    for part in set(parts):
        for order in map("".join, permutations("ABCDE")):
            left = {k for k, p in enumerate(parts) if p == part}
            everyone = set(left)
            for step, f in enumerate(order, 1):
                removed = {k for k in left if f in fails[k]}
                failing = {k for k in everyone if f in fails[k]}
                expected[part, order, step] = [len(left - removed), len(removed), len(failing - left), sum(fails[k] == {f} for k in everyone),
                                               sum(k % 3 == 0 for k in removed)]
                shapley[part, f] += len(removed)
                left -= removed
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.filter_interactions(flagged, lost=["good"]).collect()}
    assert found == {key: [*counts, shapley[key[0], key[1][key[2] - 1]]] for key, counts in expected.items()}


def test_large_groups_of_repeats(spark):
    # Half of the rows share one text, the others come in pairs or alone.
    rows = [(k, "copy" if k % 2 else str(k // 4)) for k in range(6000)] + [(-1, None), (7000, None)]
    docs = spark.createDataFrame(rows, "id long, content string")
    found = {r.id: r.again for r in filter_audit.with_repeats(docs, "id", "content", "again").collect()}
    first = {}
    for key, content in sorted(rows):
        first.setdefault(content, key)
    assert found == {key: content is not None and first[content] < key for key, content in rows}


@pytest.mark.parametrize("job, sql", [(queries.document_filter_audit, reference_sql.DOCUMENT_FILTER_AUDIT_SQL),
                                      (queries.benchmark_matches, reference_sql.BENCHMARK_MATCHES_SQL)])
def test_jobs_equal_their_sql(spark, data_root, job, sql):
    equals_sql(spark, job(spark, f"{data_root}/sf0.001"), sql, f"{data_root}/sf0.001")


def test_ranked_search_equals_scoring_all(spark):
    texts = made_up_texts(300, 3)
    wanted = [(1, "a b b é"), (2, "same B"), (3, None), (4, "nowhere"), (5, "C, c; d"), (None, "j"), (1, "a b b é"), (7, "")]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, score string").repartition(4)
    items = spark.createDataFrame(wanted, "item_id int, text string")
    counts = [Counter(TERM.findall((t or "").translate(CAPITALS))) for t in texts]
    filled, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    expected = []
    for item, text in set(wanted):
        scores = []
        for k, held in enumerate(counts):
            length = 75 + 25 * held.total() * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(t in c for c in counts) + 1))) *
                        (1_000_000_000 * held[t] // (1000 * held[t] + 12 * length)) for t in TERM.findall((text or "").translate(CAPITALS)))
            scores.append((-score, k))
        expected += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:7], 1) if score]
    found = ranked_search.rank_documents(docs, items, k=7, queries_per_pass=3)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("groups", [3, 4096])
def test_ball_bounds_cover_their_rows(groups):
    rng = np.random.default_rng(4)
    dense = rng.integers(0, 10**6, (200, 50)) * (rng.random((200, 50)) < 0.2)
    dense[:, 0] = 5
    owner, columns = np.nonzero(dense)
    rows = SparseRows(np.searchsorted(owner, np.arange(201)), columns, dense[owner, columns])
    tree = BallTree(rows, 50, leaf_rows=8, groups=groups)
    asked = rng.integers(0, 10**4, (20, 50)) * (rng.random((20, 50)) < 0.2)
    bounds, products = tree.bounds(asked), asked @ dense.T
    for node, (places, _) in tree.leaves.items():
        assert (bounds[:, node] >= products[:, places].max(axis=1)).all()
    assert sorted(p for places, _ in tree.leaves.values() for p in places) == list(range(200))
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for query, bound, product in zip(asked, bounds, products, strict=True):
        scores, keys = tree.search(query, bound, np.arange(200), nothing, 10)
        best = sorted((-p, k) for k, p in enumerate(product) if p > 0)[:10]
        assert list(zip(-scores, keys, strict=True)) == best


RULES = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "a.org", "/x/"), url_filter.Rule("block", "a.org", "/x1"), url_filter.Rule("allow", "b.a.org", "/x/y")]


def test_longest_rule_decides(spark):
    cases = [("https://A.Org/x/1?q", "a.org", "/x/1", "a.org/x/", "block"), ("http://b.a.org/x/y", "b.a.org", "/x/y", "b.a.org/x/y", "allow"),
             ("http://ba.org/x/#f", "ba.org", "/x/", "org/", "allow"), ("http://a.org", "a.org", "", None, "allow"), ("//a.org/x/", "", "", None, "allow"),
             ("x://a.org?u=http://b.org/", "a.org", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    pages = spark.createDataFrame([(k, c[0], "clash") for k, c in enumerate(cases * 2)], "page_id long, url string, host string")
    found = {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert found == dict(enumerate(cases * 2))
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    with pytest.raises(ValueError):
        url_filter.judge_urls(pages, [*RULES, url_filter.Rule("block", "org")])


def test_trees_foresee_verdicts_of_unseen_addresses(spark):
    random.seed(5)

    def address(bad: bool) -> str:
        name = "".join(random.choices("abcdefghijklmnopqrstuvwxyz" + "0123456789" * 2 * bad, k=random.randrange(6, 12 + 8 * bad)))
        query = "&".join(f"p{i}={random.random()}" for i in range(random.randrange(4 * bad + 1)))
        return f"http://{name}.{random.choice(['site', 'shop', 'info'] if bad else ['site', 'edu', 'info'])}/{'a/' * random.randrange(4)}page?{query}"

    rows = [(address(k % 3 == 0), "block" if k % 3 == 0 else "allow") for k in range(3000)]
    labelled = spark.createDataFrame(rows[:2000] + [rows[0]] * 500 + [(None, "block"), ("http://x.y/", None)], "url string, verdict string")
    unseen = spark.createDataFrame([(u, v) for u, v in rows[2000:]], "url string, truth string")
    judged = url_filter.judge_urls(unseen, [], labelled=labelled)
    assert judged.agg(F.avg((F.col("verdict") == F.col("truth")).cast("int"))).first()[0] > 0.95
