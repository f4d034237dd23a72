"""Vector links against all pairs, components against a union of sets, and archive records."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from credscope.llm import projection_forest, warc
from credscope.llm.graphs import connected_components


def test_components_of_random_links(spark):
    random.seed(7)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(220)] + [(5, 5), (None, 1)]
    group = list(range(300))
    for a, b in links[:-1]:
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = connected_components(spark.createDataFrame(links, "key long, other long")).collect()
    assert {r.node for r in found} == {x for a, b in links[:-1] if a != b for x in (a, b)}
    assert all(r.component == group[r.node] for r in found)


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([c + 0.15 * rng.standard_normal((12, 16)) for c in centres]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(720, vectors[0].tolist()), (721, None), (722, [0.0] * 16), (723, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in projection_forest.similar_vectors(table, leaf_rows=100).collect()}
    units = np.concatenate([vectors, vectors[:1]]).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    true = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[k].n_links for k in range(721)])
    assert (got <= true).all() and got.sum() >= 0.95 * true.sum()
    assert found[720].component_id == 0 and not found[720].kept
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in (721, 722, 723))
    assert projection_forest.similar_vectors(table.limit(0)).count() == 0


def test_links_within_a_large_dense_group(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((6000, 64))
    # Half of the vectors are near copies of one, at cosines around 0.94.
    vectors[::2] = rng.standard_normal(64) + 0.25 * rng.standard_normal((3000, 64))
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in projection_forest.similar_vectors(table, leaf_rows=60).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    true = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[k].n_links for k in range(len(vectors))])
    assert (got <= true).all() and got.sum() >= 0.999 * true.sum()
    assert {found[k].component_id for k in range(0, len(vectors), 2)} == {0}


def test_plain_text_keeps_bare_less_than_signs(spark):
    pages = ["<p>if a < b</p><p>more</p><p>see <a href=x>this</a>, 1 <2", "<div>x <y</div><p>kept</p><p><b>too</b><!doctype x>"]
    found = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").select(
        "page_id", warc.plain_text(F.col("html")).alias("text")).orderBy("page_id").collect()
    assert [r.text for r in found] == ["if a < b\nmore\nsee this, 1 <2", "x\nkept\ntoo"]


def test_derived_records_refer_to_their_source(spark, scratch_dir):
    page = "<html><head><title>A &amp; B</title></head><body><script>x()</script><p>Fish  &amp; chips</p><p>caf&eacute;</body>"
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x\r\n", page, "sha1:ABC", 7),
            (None, None, None, None, None, None, 8)]
    columns = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, page_id long"
    records = warc.derive_records(spark.createDataFrame(rows, columns))
    found = {(r.page_id, r.record_type): r for r in records.collect()}
    text, about = found[7, "conversion"], found[7, "metadata"]
    assert text.block == "Fish & chips\ncafé"
    assert text.refers_to == about.refers_to == "<urn:uuid:1>"
    assert (text.concurrent_to, about.concurrent_to) == (about.record_id, text.record_id)
    assert "source-digest: sha1:ABC\r\n" in about.block and "source-header: Server: x\r\n" in about.block
    assert text.block_digest == "sha256:" + hashlib.sha256(text.block.encode()).hexdigest()
    assert found[8, "conversion"].block == "" and "Refers-To" not in found[8, "conversion"].headers
    warc.write_archive(records.where("page_id = 7").coalesce(1), f"{scratch_dir}/archive")
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(scratch_dir, "archive").glob("*.gz"))
    for _ in range(2):
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
        data = rest[length + 4 :]
    assert data == b""
