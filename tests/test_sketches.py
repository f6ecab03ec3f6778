"""Approximate counts checked against exact counts of the same data."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexstats.operators import sketches as S
from lexstats.plans import corpus as Q


def test_vocabulary_estimate_within_two_percent(spark, tables_medium):
    exact = Q.word_moments(spark, tables_medium).count()
    est = Q.approx_vocabulary_size(spark, tables_medium).first().vocabulary_estimate
    assert abs(est - exact) <= 0.02 * exact


def test_vocabulary_by_corpus(spark, tables_medium):
    exact = {r.corpus: r.n for r in Q.partial_moments_by_corpus(spark, tables_medium).groupBy("corpus").agg(F.count("*").alias("n")).collect()}
    est = {r.corpus: r.vocabulary_estimate for r in Q.approx_vocabulary_by_corpus(spark, tables_medium).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.02 * n, 10), k


def test_frequent_words_bounds(spark, tables_medium):
    p = Q.read_paragraphs(spark, tables_medium).count()
    exact = {r.word: r.para_count for r in Q.word_moments(spark, tables_medium).collect()}
    got = {r.word: r.est_para_count for r in Q.frequent_words_approx(spark, tables_medium).collect()}
    for w, c in exact.items():
        if c >= 0.001 * p:
            assert w in got
        if c < 0.0005 * p:
            assert w not in got
    for w, e in got.items():
        assert exact[w] - 0.0005 * p <= e <= exact[w] + 0.0005 * p


def test_para_counts_never_underestimate(spark, tables_medium):
    p = Q.read_paragraphs(spark, tables_medium).count()
    exact = {r.word: r.para_count for r in Q.word_moments(spark, tables_medium).collect()}
    got = {r.word: r.est_para_count for r in Q.approx_word_para_counts(spark, tables_medium).collect()}
    assert set(got) == set(exact)
    assert all(got[w] >= c for w, c in exact.items())
    close = sum(1 for w, c in exact.items() if got[w] <= c + 0.0001 * p)
    assert close >= 0.99 * len(exact)


def test_frequent_items_of_separate_runs_unite(spark, monkeypatch):
    # A small summary has to drop rare items.
    monkeypatch.setattr(S, "TRACKED_ITEMS", 100)
    runs = [spark.createDataFrame([(f"w{i % 7}" if i % 2 else f"rare{run}-{i}",) for i in range(4000)], "word string") for run in range(3)]
    united = S.frequent_sketches(runs[0]).union(S.frequent_sketches(runs[1])).union(S.frequent_sketches(runs[2]))
    got = {r.word: r.estimate for r in S.frequent_items(united).collect()}
    assert len(got) <= 200
    for i in range(7):
        true = 3 * sum(1 for k in range(1, 4000, 2) if k % 7 == i)
        assert true <= got[f"w{i}"] <= true + 0.03 * 12000


def test_distinct_sketches_union(spark):
    df = spark.createDataFrame([(i % 4, f"w{i}") for i in range(5000)], "slice int, word string")
    parts = S.distinct_sketches(df, "word", by=["slice"])
    total = S.union_distinct_sketches(parts).first().vocabulary_estimate
    assert abs(total - 5000) <= 0.02 * 5000


def test_vocabulary_in_range_from_daily_sketches(spark, tables_medium):
    exact = Q.range_word_statistics(spark, tables_medium).count()
    est = Q.vocabulary_in_range(spark, tables_medium).first().vocabulary_estimate
    assert abs(est - exact) <= max(0.02 * exact, 10)
    empty = Q.vocabulary_in_range(spark, tables_medium, "1999-01-01", "1999-01-02").first().vocabulary_estimate
    assert empty == 0
