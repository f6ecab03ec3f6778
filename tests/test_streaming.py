"""Streaming statistics over files arriving in a folder, with a stop and a restart."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from lexstats.operators import moments as M
from lexstats.sources.stats_files import SAVED_STATS_SCHEMA
from lexstats.streaming import word_stats as S
from lexstats.streaming.changelog import changelog_writer, compact, latest_rows
from tests.helpers import as_dict, multiset, texts

SCHEMA = "text string"


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_restarts_without_loss_or_repeats(spark, scratch):
    batches = [["a b", "a\nb b"], ["", None], ["c a"], ["a", "a b c\r\n"]]
    src, log, ck = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ck"
    for i, part in enumerate(batches[:2]):
        texts(spark, part).write.parquet(f"{src}/{i:03d}")
    _drain(S.start_word_statistics(S.file_stream(spark, f"{src}/*", SCHEMA), log, ck, available_now=True))
    first_half = texts(spark, [t for b in batches[:2] for t in b])
    assert compact(spark, log, ["word"]) is not None
    assert as_dict(S.read_statistics(spark, log)) == as_dict(M.corpus_word_statistics(first_half))
    for i, part in enumerate(batches[2:], start=2):
        texts(spark, part).write.parquet(f"{src}/{i:03d}")
    _drain(S.start_word_statistics(S.file_stream(spark, f"{src}/*", SCHEMA), log, ck, available_now=True))
    everything = texts(spark, [t for b in batches for t in b])
    assert as_dict(S.read_statistics(spark, log)) == as_dict(M.corpus_word_statistics(everything))
    compact(spark, log, ["word"])
    assert as_dict(S.read_statistics(spark, log)) == as_dict(M.corpus_word_statistics(everything))
    counters = S.read_counters(spark, log).first()
    assert (counters.input_documents, counters.input_words) == (7, 3)


def test_keyed_stream(spark, scratch):
    src, log, ck = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ck"
    texts(spark, ["k\ta a", "k\ta a", "notab", "x\tb\tc"], "line").write.parquet(f"{src}/000")
    _drain(S.start_keyed_word_statistics(S.file_stream(spark, f"{src}/*", "line string"), log, ck, available_now=True))
    got = {w: v[:3] for w, v in as_dict(S.read_statistics(spark, log)).items()}
    assert got == {"a": (2, 4, 8), "b": (1, 1, 1), "c": (1, 1, 1)}


def test_saved_stats_stream_counts_repeats_once_across_batches(spark, scratch):
    src, log, ck, q = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ck", f"{scratch}/q"
    t = datetime.datetime(2026, 2, 1)
    first = [(1, "a", 1, 2, 4, 2.0, 0.0, t), (1, "b", None, 1, 1, None, None, t)]
    second = [(1, "a", 1, 2, 4, 2.0, 0.0, t), (2, "a", 2, 2, 2, 1.0, 0.0, t), (2, "c", 0, 0, 0, None, None, t)]
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, SAVED_STATS_SCHEMA).write.parquet(f"{src}/{i:03d}")
        stream = S.file_stream(spark, f"{src}/*", SAVED_STATS_SCHEMA.simpleString()[7:-1].replace(":", " "))
        for query in S.start_merge_saved_stats(stream, log, ck, q, available_now=True):
            _drain(query)
    got = as_dict(S.read_statistics(spark, log))
    assert {w: v[:3] for w, v in got.items()} == {"a": (3, 4, 6)}
    reasons = sorted(r.reason for r in spark.read.parquet(q).select("reason").collect())
    assert reasons == ["bad_counts", "null_count"]
    assert spark.read.parquet(q).where(F.col("word") == "b").count() == 1


def test_stream_per_slice(spark, scratch):
    src, log, ck = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ck"
    rows = [("c1", "a b a"), (None, "a"), ("c1", "b\nb"), ("c2", "")]
    spark.createDataFrame(rows, "corpus string, text string").write.parquet(f"{src}/000")
    stream = S.file_stream(spark, f"{src}/*", "corpus string, text string")
    _drain(S.start_word_statistics(stream, log, ck, available_now=True, by=["corpus"]))
    got = multiset(S.read_statistics(spark, log, ["corpus"]))
    batch = M.corpus_word_statistics(spark.createDataFrame(rows, "corpus string, text string"), "text", by=["corpus"])
    assert got == multiset(batch)


def test_log_of_many_batches_is_read_from_the_last_snapshot_on(spark, scratch):
    write = changelog_writer(scratch, ["word"], compact_every=3)
    for n in range(8):
        write(spark.createDataFrame([("each", n), (f"only {n}", n)], "word string, n bigint"), n)
    # A batch that Spark runs again after a failure.
    write(spark.createDataFrame([("each", 7), ("only 7", 7)], "word string, n bigint"), 7)
    latest = latest_rows(spark, scratch, ["word"])
    assert as_dict(latest) == {"each": (7,)} | {f"only {n}": (n,) for n in range(8)}
    folders = {f.removeprefix("file://").removeprefix(scratch).split("/")[1] for f in latest.inputFiles()}
    assert folders == {"_compacted", "batch_id=6", "batch_id=7"}
    assert compact(spark, scratch, ["word"]) is not None
    assert compact(spark, scratch, ["word"]) is None
    assert latest_rows(spark, scratch, ["word"]).count() == 9
