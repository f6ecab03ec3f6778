"""Word moments, statistics, merges and counters on hand-derived inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexstats.operators import counters as C
from lexstats.operators import moments as M
from lexstats.operators import words as W
from lexstats.plans import corpus as Q
from tests.helpers import as_dict, texts

FOUR_LINES = ["The cat, the dog.", "the THE the cat", "", "Dog--bird? the"]


def test_statistics_of_four_lines(spark):
    stats = as_dict(M.word_statistics(texts(spark, FOUR_LINES)))
    assert stats["bird"] == (1, 1, 1, 1.0, 0.0)
    assert stats["cat"] == (2, 2, 2, 1.0, 0.0)
    assert stats["dog"] == (2, 2, 2, 1.0, 0.0)
    assert stats["the"][:4] == (3, 6, 14, 2.0)
    assert abs(stats["the"][4] - 2.0 / 3.0) < 1e-12
    assert stats["the"][4] == 14 / 3 - 2.0 * 2.0
    assert set(stats) == {"bird", "cat", "dog", "the"}


def test_counters_of_four_lines(spark):
    row = C.job_counters(texts(spark, FOUR_LINES)).first()
    assert (row.input_documents, row.output_words, row.input_words) == (4, 8, 4)


def test_merge_of_two_halves_equals_whole(spark):
    first = M.word_statistics(texts(spark, FOUR_LINES[:2]))
    second = M.word_statistics(texts(spark, FOUR_LINES[2:]))
    assert as_dict(first)["the"][:3] == (2, 5, 13)
    assert as_dict(second)["the"][:3] == (1, 1, 1)
    merged = as_dict(M.merge_word_statistics(first, second))
    assert merged == as_dict(M.word_statistics(texts(spark, FOUR_LINES)))


def test_repeated_lines_are_separate_paragraphs(spark):
    assert as_dict(M.word_moments(texts(spark, ["a a", "a a"]))) == {"a": (2, 4, 8)}


def test_squares_do_not_wrap(spark):
    line = " ".join(["a"] * 46341)
    stats = as_dict(M.word_statistics(texts(spark, [line])))
    assert stats["a"] == (1, 46341, 2147488281, 46341.0, 0.0)


def test_null_text_gives_no_words(spark):
    df = texts(spark, [None, "x"])
    assert as_dict(M.corpus_word_statistics(df)) == {"x": (1, 1, 1, 1.0, 0.0)}
    row = C.job_counters(W.paragraphs(df, "text", position=None)).first()
    assert row.input_documents == 1


def test_statistics_do_not_depend_on_partitioning(spark, tables_small):
    from lexstats.plans.tables import table

    corpus = table(spark, tables_small, "corpus_lines").select("text")
    a = M.corpus_word_statistics(corpus.repartition(1))
    b = M.corpus_word_statistics(corpus.repartition(7, "text"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_laws_on_corpus(spark, tables_small):
    stats = Q.word_statistics(spark, tables_small)
    broken = stats.where(~((F.col("para_count") <= F.col("total_count")) & (F.col("total_count") <= F.col("sum_squares"))))
    assert broken.count() == 0
    assert stats.where(F.col("mean") < 1).count() == 0
    tokens = Q.tokenize(spark, tables_small).count()
    assert stats.agg(F.sum("total_count")).first()[0] == tokens
    pairs = Q.term_frequencies(spark, tables_small).count()
    assert stats.agg(F.sum("para_count")).first()[0] == pairs


def test_partials_by_corpus_merge_into_whole(spark, tables_small):
    assert Q.merge_consistency_check(spark, tables_small).count() == 0
    merged = M.sum_moments(Q.partial_moments_by_corpus(spark, tables_small))
    whole = Q.word_moments(spark, tables_small)
    assert merged.exceptAll(whole.select(*merged.columns)).count() == 0


def test_daily_moments_merge_into_range(spark, tables_small):
    daily = Q.daily_word_moments(spark, tables_small)
    merged = Q.statistics_over_days(daily, "2026-03-01", "2026-04-01")
    ranged = Q.range_word_statistics(spark, tables_small)
    assert merged.exceptAll(ranged.select(*merged.columns)).count() == 0
    assert ranged.exceptAll(merged.select(*ranged.columns)).count() == 0


def test_corpus_totals_agree_with_other_queries(spark, tables_small):
    t = Q.corpus_totals(spark, tables_small).first()
    stats = Q.word_statistics(spark, tables_small)
    sums = stats.agg(F.sum("total_count"), F.sum("para_count"), F.count("*")).first()
    assert (t.tokens, t.pairs, t.vocabulary) == tuple(sums)
    assert t.paragraphs == Q.read_paragraphs(spark, tables_small).count()
    assert t.pairs <= t.tokens
    counters = Q.job_counters(spark, tables_small).first()
    assert (counters.input_documents, counters.output_words, counters.input_words) == (t.paragraphs, t.pairs, t.vocabulary)


def test_sorted_statistics_follow_utf8_bytes(spark, tables_small):
    words = [r.word for r in Q.sorted_word_statistics(spark, tables_small).collect()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_paragraph_length_buckets(spark, scratch):
    import os

    from lexstats.plans import corpus as corpus_queries

    # Made-up lines of 0, 1, 2, 3, 4, 7, 8 and 1025 words.
    sizes = [0, 1, 2, 3, 4, 7, 8, 1025]
    rows = [(i, f"f{i}", " ".join(["w"] * n)) for i, n in enumerate(sizes)]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, "line_id bigint, file_path string, text string").write.parquet(f"{folder}/corpus_lines.parquet")
    got = sorted(tuple(r) for r in corpus_queries.paragraph_length_histogram(spark, folder).collect())
    assert got == [(0, 1, 0, 0), (1, 1, 1, 1), (2, 2, 5, 3), (4, 2, 11, 7), (8, 1, 8, 8), (1024, 1, 1025, 1025)]


def test_dispersion_report_is_ranked(spark, tables_small):
    rows = Q.word_dispersion_report(spark, tables_small, top=5, min_paragraphs=2).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert all(a.variance >= b.variance for a, b in zip(rows, rows[1:]))
    assert all(r.para_count >= 2 for r in rows)


def test_counters_on_the_documents_table(spark, tables_small):
    """Counts over the shared ``documents`` table, derived independently for this table."""
    from lexstats.plans.tables import table

    docs = table(spark, tables_small, "documents").select("text")
    paragraphs = W.paragraphs(docs, "text", position=None)
    row = C.job_counters(paragraphs).first()
    assert (row.input_documents, row.output_words, row.input_words) == (1829, 64580, 23339)
    assert W.tokenize(paragraphs, "text").count() == 79393
