"""The whole cleaning pipeline over documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"en": "the and of house green water stone light".split(), "de": "der und von haus grün wasser stein licht".split()}


def test_pipeline_keeps_and_packs_the_right_documents(spark, scratch):
    rng = random.Random(2)
    prose = lambda lang, n: " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(9)) for _ in range(n))
    texts = [prose(lang, 80) for lang in ("en", "de") for _ in range(20)]
    texts += [texts[0], f"{texts[1]} one more", "Write to ann@example.org now. " + prose("en", 40), "123 456", None, ""]
    rows = [(i, t, "de" if 20 <= i < 40 else "en", "s", len(t or ""), "x", 1, "y") for i, t in enumerate(texts)]
    # Column names that need quoting or that the stages use themselves.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `source url` string, `meta.url` int, spans string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
    assert "ann@example.org" not in "".join(r.text or "" for r in kept.collect())
    packed = corpus_pipeline.run(spark, scratch)
    # No letters (43 to 45), an exact copy (0 goes, 40 stays) and one of two near copies.
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids == set(range(43)) - {0, 41}
