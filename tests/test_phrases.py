"""Repeated phrases and phrase search against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from lexstats.operators import words as W
from lexstats.plans import corpus
from lexstats.sources.word_index import search_phrases, write_word_index


def _closed_phrases(paragraphs: dict, least: int) -> dict[str, tuple]:
    """Every phrase of every length, counted one by one."""
    holding, total = defaultdict(set), Counter()
    for i, words in paragraphs.items():
        for a in range(len(words)):
            for b in range(a + 2, len(words) + 1):
                holding[tuple(words[a:b])].add(i)
                total[tuple(words[a:b])] += 1
    frequent = {p: len(s) for p, s in holding.items() if len(s) >= least}
    within = defaultdict(int)
    for p, n in frequent.items():
        for part in (p[1:], p[:-1]):
            within[part] = max(within[part], n)
    return {" ".join(p): (len(p), n, total[p]) for p, n in frequent.items() if within[p] < n}


def _tokens(spark, folder) -> dict:
    lines = defaultdict(list)
    for r in corpus.tokenize(spark, folder).orderBy("pos").collect():
        lines[r.line_id, r.para_no].append(r.word)
    return lines


def test_search_reads_only_the_files_of_its_words(spark, scratch, capsys):
    df = spark.createDataFrame([(1, "b a, a a"), (2, "c A"), (3, ""), (4, None)], "id long, text string")
    write_word_index(W.paragraphs(df, "text", ["id"], position=None), f"{scratch}/index", ["id"])
    write_word_index(spark.createDataFrame([(5, "a--a")], "id long, text string"), f"{scratch}/index", ["id"])
    found = search_phrases(spark, f"{scratch}/index", ["a a", "zzz"], ["id"])
    assert {tuple(r) for r in found.collect()} == {("a a", 1, 1), ("a a", 1, 2), ("a a", 5, 0)}
    found.explain("formatted")
    assert "In(word, [a,zzz])" in capsys.readouterr().out
    stored = [r.word for r in spark.read.parquet(f"{scratch}/index").where("id < 5").collect()]
    assert Counter(stored) == Counter("abac")


def test_index_reads_every_text_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    texts = spark.range(300).select("id", seen.asNondeterministic()(F.concat(F.lit("row "), "id")).alias("text"))
    write_word_index(texts, f"{scratch}/index", ["id"])
    assert read.value == 300 and spark.read.parquet(f"{scratch}/index").count() == 600
