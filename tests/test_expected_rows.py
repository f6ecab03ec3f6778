"""Queries on a few small made-up tables, against rows worked out by hand."""

from __future__ import annotations

import pytest

from lexstats.plans import corpus, earlier_runs, keyed
from tests.helpers import multiset


@pytest.fixture()
def tables(spark, scratch) -> str:
    lines = [
        (1, "a.txt", 0, "Red red, owl\nblue"),
        (2, "a.txt", 1, None),
        (3, "b.txt", 0, "fish"),
        (4, "b.txt", 1, "fish_fish: FISH"),
    ]
    spark.createDataFrame(lines, "line_id bigint, file_path string, line_no bigint, text string").write.parquet(f"{scratch}/corpus_lines.parquet")
    records = [("f", 0, "k\tA a b"), ("f", 0, "k\tA a b"), ("f", 1, "k\ta"), ("f", 2, "solo"), ("g", 0, "\tx\ty")]
    spark.createDataFrame(records, "file_path string, line_no bigint, line string").write.parquet(f"{scratch}/keyed_records.parquet")
    saved = [(1, "a", 2, 4, 10, 9.0, None), (1, "a", 2, 4, 10, 9.0, None), (2, "b", 0, 0, 0, None, None), (2, "c", None, 1, 1, 1.0, 0.0)]
    schema = "run_id bigint, word string, para_count bigint, total_count bigint, sum_squares bigint, mean double, variance double"
    spark.createDataFrame(saved, schema).write.parquet(f"{scratch}/saved_stats.parquet")
    return scratch


def test_paragraph_moments(spark, tables):
    got = multiset(corpus.paragraph_moments(spark, tables))
    assert got == sorted(
        [(1, 0, "red", 1, 2, 4), (1, 0, "owl", 1, 1, 1), (1, 1, "blue", 1, 1, 1), (3, 0, "fish", 1, 1, 1), (4, 0, "fish", 1, 3, 9)], key=repr
    )


def test_file_word_statistics(spark, tables):
    got = multiset(corpus.file_word_statistics(spark, tables))
    assert got == [
        ("a.txt", "blue", 1, 1, 1, 1.0, 0.0),
        ("a.txt", "owl", 1, 1, 1, 1.0, 0.0),
        ("a.txt", "red", 1, 2, 4, 2.0, 0.0),
        ("b.txt", "fish", 2, 4, 10, 2.0, 1.0),
    ]


def test_stats_record(spark, tables):
    got = {r.word: (list(r.record.counts), list(r.record.stats)) for r in corpus.stats_record(spark, tables).collect()}
    assert got == {"red": ([1, 2, 4], [2.0, 0.0]), "owl": ([1, 1, 1], [1.0, 0.0]), "blue": ([1, 1, 1], [1.0, 0.0]), "fish": ([2, 4, 10], [2.0, 1.0])}


def test_listed_files_of_the_corpus(spark, tables):
    places = lambda df: sorted((r.file_path, r.line_no) for r in df.collect())
    a, b = [("a.txt", 0), ("a.txt", 1)], [("b.txt", 0), ("b.txt", 1)]
    assert places(corpus.read_multi_path(spark, tables)) == a + b
    assert places(corpus.read_multi_path(spark, tables, ["b.txt"])) == b
    assert places(corpus.read_multi_path(spark, tables, ["b.txt", "a.txt", "b.txt", "none.txt"])) == sorted(a + b + b)
    assert places(corpus.read_multi_path(spark, tables, [])) == []


def test_word_mean_variance(spark, tables):
    got = earlier_runs.word_mean_variance(spark, tables).select("run_id", "word", "mean", "variance")
    assert multiset(got) == [(1, "a", 2.0, 1.0), (1, "a", 2.0, 1.0)]


def test_keyed_moments_by_key(spark, tables):
    got = multiset(keyed.keyed_moments_by_key(spark, tables))
    assert got == [("", "x", 1, 1, 1), ("", "y", 1, 1, 1), ("k", "a", 3, 5, 9), ("k", "b", 2, 2, 2)]


def test_keyed_term_frequencies(spark, tables):
    got = multiset(keyed.keyed_term_frequencies(spark, tables))
    assert got == [("f", 0, "k", "a", 2), ("f", 0, "k", "a", 2), ("f", 0, "k", "b", 1), ("f", 0, "k", "b", 1), ("f", 1, "k", "a", 1), ("g", 0, "", "x", 1), ("g", 0, "", "y", 1)]
