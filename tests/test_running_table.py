"""The versioned statistics table: idempotent batches and incremental windows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lexstats.operators import moments as M
from lexstats.plans import corpus as Q
from lexstats.plans.running_table import FANOUT, CorrectedStatistics, IncrementalStatistics, StatisticsTable
from lexstats.plans.tables import table
from tests.helpers import as_dict, texts


def test_batches_apply_once(spark, scratch):
    t = StatisticsTable(spark, f"{scratch}/t")
    assert t.read().count() == 0
    assert t.apply(M.word_moments(texts(spark, ["a b", "a"])), "b1")
    assert t.apply(M.word_moments(texts(spark, ["a c"])), "b2")
    assert not t.apply(M.word_moments(texts(spark, ["a c"])), "b2")
    got = as_dict(t.read())
    assert got == {"a": (3, 3, 3, 1.0, 0.0), "b": (1, 1, 1, 1.0, 0.0), "c": (1, 1, 1, 1.0, 0.0)}
    assert t.version() == 2


def test_small_batches_do_not_rewrite_a_large_table(spark, scratch):
    large = texts(spark, [" ".join(f"w{i}" for i in range(2000))])
    t = StatisticsTable(spark, f"{scratch}/levels")
    t.apply(M.word_moments(large), "large")
    first = t.runs()[0]
    batches = [f"w{i} w{i} new{i % 7}" for i in range(30)]
    for i, text in enumerate(batches):
        t.apply(M.word_moments(texts(spark, [text])), f"b{i}")
        assert t.runs()[0] == first
        # Few runs to read, however many batches came.
        assert len(t.runs()) <= 1 + (FANOUT - 1) * 4
        files = spark.read.schema("word string").parquet(f"{scratch}/levels/{t.runs()[-1][0]}")
        assert files.count() <= 3 * (i + 1)
    whole = as_dict(M.word_statistics(large.union(texts(spark, batches))))
    assert as_dict(t.read()) == whole == as_dict(StatisticsTable(spark, f"{scratch}/levels").read())


def test_load_time_bounds_reach_the_scan(spark, tables_small, scratch, capsys):
    lines = table(spark, tables_small, "corpus_lines").select("line_id", "loaded_at", "text")
    inc = IncrementalStatistics(spark, f"{scratch}/pushed", step=timedelta(days=60))
    inc.run(lines, max_batches=1)
    inc._pending(lines, F.col("loaded_at"), "line_id").explain("formatted")
    assert "GreaterThan(loaded_at," in capsys.readouterr().out


def test_incremental_run_survives_stops(spark, tables_small, scratch):
    lines = table(spark, tables_small, "corpus_lines").select("line_id", "loaded_at", "text")
    inc = IncrementalStatistics(spark, f"{scratch}/inc", step=timedelta(days=60))
    assert inc.run(lines, max_batches=2) == 2
    # A new process picks the table up where the stopped one left it.
    resumed = IncrementalStatistics(spark, f"{scratch}/inc")
    assert resumed.run(lines) == 1
    assert resumed.run(lines) == 0
    whole = Q.word_statistics(spark, tables_small)
    got = resumed.read()
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_lines_that_arrive_after_a_run_are_counted_once(spark, scratch):
    first, later = datetime(2026, 1, 2), datetime(2026, 1, 4)
    rows = [(1, first, "a b"), (2, later, "a")]
    frame = lambda r: spark.createDataFrame(r, "line_id long, loaded_at timestamp, text string")
    inc = IncrementalStatistics(spark, f"{scratch}/later")
    assert inc.run(frame(rows)) == 1
    rows += [(3, later, "a c"), (4, datetime(2026, 1, 5), "b b")]  # the same instant, and a day later
    assert inc.run(frame(rows)) == 1
    rows += [(5, datetime(2026, 1, 5), "c")]
    assert inc.run(frame(rows)) == 1
    assert inc.run(frame(rows)) == 0
    assert as_dict(inc.read()) == {"a": (3, 3, 3, 1.0, 0.0), "b": (2, 3, 5, 1.5, 0.25), "c": (2, 2, 2, 1.0, 0.0)}


def test_corrected_lines_count_once_in_their_latest_version(spark, scratch):
    day = lambda d: datetime(2026, 1, d)
    schema = "file_path string, line_no long, line_id long, loaded_at timestamp, text string"
    rows = [("f", 0, 1, day(1), "a a"), ("f", 1, 2, day(1), "b"), ("g", 0, 3, day(1), "a"), ("g", 1, 9, day(1), "d")]
    run = lambda: CorrectedStatistics(spark, f"{scratch}/corrected").run(spark.createDataFrame(rows, schema))
    read = lambda: as_dict(CorrectedStatistics(spark, f"{scratch}/corrected").read())
    assert run() == 1
    assert read() == {"a": (2, 3, 5, 1.5, 0.25), "b": (1, 1, 1, 1.0, 0.0), "d": (1, 1, 1, 1.0, 0.0)}
    # Delivered again unchanged, corrected at the same instant under a greater id, and emptied.
    rows += [("f", 0, 4, day(2), "a a"), ("f", 1, 5, day(1), "c"), ("g", 1, 6, day(2), None)]
    assert run() == 1
    assert read() == {"a": (2, 3, 5, 1.5, 0.25), "c": (1, 1, 1, 1.0, 0.0)}
    rows += [("g", 1, 7, day(3), "c"), ("f", 0, 8, day(3), "e")]
    assert run() == 1 and run() == 0
    assert read() == {"a": (1, 1, 1, 1.0, 0.0), "c": (2, 2, 2, 1.0, 0.0), "e": (1, 1, 1, 1.0, 0.0)}
