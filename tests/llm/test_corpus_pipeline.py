"""All stages of the corpus pipeline, from documents to token ids."""

from __future__ import annotations

import os

import corpus_pipeline
from credscope.llm import bpe


def test_documents_pass_through_all_stages(spark, scratch_dir):
    words = [f"{w}{k}" for k in range(12) for w in ("river", "stone", "cloud", "maple", "train")]
    # Made-up texts and a made-up address.
    texts = [
        "Please write to anna.berg@example.org about it. " + " ".join(words[:30]),
        " ".join(words[20:]), " ".join(words[20:]) + " end",
        None, "", "123 456 !", "Größe 東京 " + " ".join(reversed(words)),
    ]
    spark.createDataFrame([(k, t, None, "web") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir)
    codec = bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = {r[0]: bytes(r[1]).decode() for r in found.select("doc_id", codec.decode(found["ids"])).collect()}
    # One of the two near copies stays; texts without letters have no language.
    assert len(decoded) == 3 and {0, 6} < set(decoded)
    assert decoded[6] == texts[6]
    assert "anna.berg@example.org" not in decoded[0] and decoded[0].endswith(" ".join(words[:30]))
