"""Text sources and statistics files: line reading, path lists, text and Parquet round trips."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lexstats.functions.stats import STATS_VALUE_PATTERN
from lexstats.operators import moments as M
from lexstats.operators import validation as V
from lexstats.sources.stats_files import (
    SAVED_STATS_SCHEMA,
    load_stats,
    read_stats_lines,
    read_stats_text,
    save_stats,
    stats_lines,
    write_stats_text,
)
from lexstats.sources.text_files import read_keyed_text, read_text_lines, scans_of_listed_paths, split_path_list
from tests.helpers import as_dict, texts


def _write(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_line_reader_splits_at_every_break(spark, scratch):
    p = _write(f"{scratch}/in/a.txt", b"one\r\ntwo\rthree\n\nlast\n")
    assert [r.text for r in read_text_lines(spark, p).collect()] == ["one", "two", "three", "", "last"]


def test_byte_order_mark_and_hidden_files(spark, scratch):
    _write(f"{scratch}/in/a.txt", "﻿word here\n".encode("utf-8"))
    _write(f"{scratch}/in/_hidden.txt", b"never\n")
    _write(f"{scratch}/in/.dot.txt", b"never\n")
    assert [r.text for r in read_text_lines(spark, f"{scratch}/in").collect()] == ["word here"]


def test_invalid_utf8_is_replaced(spark, scratch):
    p = _write(f"{scratch}/in/bad.txt", b"ok \xff end\n")
    assert read_text_lines(spark, p).first().text == "ok � end"


def test_path_listed_twice_is_read_twice(spark, scratch):
    a = _write(f"{scratch}/in/a.txt", b"x\ny\n")
    b = _write(f"{scratch}/in/b.txt", b"z\n")
    df = read_text_lines(spark, f"{a},{b},{a}", with_file=True)
    assert sorted(r.text for r in df.collect()) == ["x", "x", "y", "y", "z"]


def test_path_list_keeps_glob_groups():
    assert split_path_list("a,b/{x,y}/*.txt, c") == ["a", "b/{x,y}/*.txt", "c"]
    with pytest.raises(ValueError):
        split_path_list(" , ")


def test_keyed_files(spark, scratch):
    p = _write(f"{scratch}/in/k.tsv", b"k\ta\tb\nnotab\n\tv\n\n")
    rows = [(r.key, r.text) for r in read_keyed_text(spark, p).collect()]
    assert rows == [("k", "a\tb"), ("notab", ""), ("", "v"), ("", "")]


def test_stats_line_format(spark):
    stats = M.word_statistics(texts(spark, ["The cat, the dog.", "the THE the cat", "", "Dog--bird? the"]))
    lines = {r.word: r.line for r in stats_lines(stats).collect()}
    word, values = lines["the"].split("\t")
    fields = values.split(",")
    assert word == "the" and fields[:4] == ["3", "6", "14", "2.0"]
    assert float(fields[4]) == 14 / 3 - 4.0


def test_text_round_trip_is_exact(spark, scratch):
    # Values chosen to exercise exponent forms and long mantissas.
    df = spark.createDataFrame(
        [("a", 3, 10, 40, 10 / 3, 40 / 3 - (10 / 3) ** 2), ("b\u000bc", 1, 10**7, 10**14, 1e7, 0.0), ("é", 7, 9, 13, 9 / 7, -4.440892098500626e-16)],
        "word string, para_count bigint, total_count bigint, sum_squares bigint, mean double, variance double",
    )
    write_stats_text(df, f"{scratch}/out")
    back = read_stats_text(spark, f"{scratch}/out").select(*M.STATISTIC_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_first_word_keeps_its_byte_order_mark(spark, scratch):
    stats = M.word_statistics(texts(spark, ["\ufeffx \ufeffy \ufeff\ufeffz a"]))
    write_stats_text(stats, f"{scratch}/marked", files=3, sort_within=True)
    write_stats_text(stats.where("word <> 'a'").orderBy("word"), f"{scratch}/first")
    assert set(as_dict(read_stats_text(spark, f"{scratch}/marked"))) == {"\ufeffx", "\ufeffy", "\ufeff\ufeffz", "a"}
    assert set(as_dict(read_stats_text(spark, f"{scratch}/first"))) == {"\ufeffx", "\ufeffy", "\ufeff\ufeffz"}


def test_text_sink_refuses_existing_folder(spark, scratch):
    df = M.word_statistics(texts(spark, ["a b"]))
    write_stats_text(df, f"{scratch}/out")
    with pytest.raises(Exception):
        write_stats_text(df, f"{scratch}/out")


def test_read_stats_lines_keeps_file_names(spark, scratch):
    _write(f"{scratch}/run/part-r-00000", b"a\t1,1,1,1.0,0.0\nbad line\n")
    rows = read_stats_lines(spark, f"{scratch}/run", run_id=7).collect()
    assert {(r.run_id, r.part_file) for r in rows} == {(7, "part-r-00000")}


# Lines crafted for the test, each failing one validity check (or none).
REJECT_CASES = [
    ("w\t1,2,4,2.0,0.0", None),
    ("w\t1,2,4,2.000000E+00,0.000000E+00", None),
    ("w\t9,15,25,1.6666666666666667,-4.440892098500626e-16", None),
    ("w\t1,2,4,+2.,.5", None),
    ("word 1,1,1,1.0,0.0", "no_tab"),
    ("", "no_tab"),
    ("\t1,1,1,1.0,0.0", "empty_word"),
    ("w\t3,5,11", "field_count"),
    ("w\t1,1,1,1.0,0.0,", "field_count"),
    ("w\t 1, 1, 1, 1.0, 0.0", "not_number"),
    ("w\t2,3,x7,1.5,1.25", "not_number"),
    ("w\t99999999999999999999,1,1,1.0,0.0", "not_number"),
    ("w\t1,1,1,NaN,0.0", "not_number"),
    ("word\tpara_count,total_count,sum_squares,mean,variance", "not_number"),
    ("w\t0,1,1,1.0,0.0", "bad_counts"),
    ("w\t3,2,9,1.0,0.0", "bad_counts"),
    ("w\t2,5,4,1.0,0.0", "bad_counts"),
]


def test_stat_line_validation_reasons(spark):
    df = spark.createDataFrame([(1, "p", line) for line, _ in REJECT_CASES], "run_id bigint, part_file string, line string")
    rejects = {r.line: r.reason for r in V.stat_line_rejects(df).collect()}
    valid = {r.word for r in V.valid_stat_lines(df).collect()}
    for line, reason in REJECT_CASES:
        assert rejects.get(line) == reason, line
    assert valid == {"w"}
    assert V.valid_stat_lines(df).count() + len(rejects) == len(REJECT_CASES)


def test_saved_stats_validation(spark):
    rows = [
        (1, "a", 1, 2, 4, 2.0, 0.0),
        (1, "a", 1, 2, 4, None, None),
        (1, "b", None, 2, 4, 2.0, 0.0),
        (1, "c", 0, 0, 0, None, None),
        (1, "d", 3, 2, 9, 1.0, 0.0),
    ]
    df = spark.createDataFrame([(*r, None) for r in rows], SAVED_STATS_SCHEMA)
    reasons = {r.word: r.reason for r in V.saved_stats_rejects(df).collect()}
    assert reasons == {"b": "null_count", "c": "bad_counts", "d": "bad_counts"}
    assert V.valid_saved_stats(df).count() == 2
    assert V.once_per_run(V.valid_saved_stats(df)).count() == 1


def test_parquet_round_trip_keeps_bits(spark, scratch):
    import datetime

    rows = [(1, "a ", 1, 1, 1, -0.0, float("nan"), datetime.datetime(2026, 1, 1, 0, 0, 0, 123456)), (1, "a ", None, 1, 1, None, None, None)]
    df = spark.createDataFrame(rows, SAVED_STATS_SCHEMA)
    save_stats(df, f"{scratch}/saved")
    back = load_stats(spark, f"{scratch}/saved")
    assert back.schema == SAVED_STATS_SCHEMA
    got = back.where(F.col("para_count").isNotNull()).first()
    import math

    assert math.copysign(1.0, got.mean) == -1.0 and math.isnan(got.variance)
    assert got.saved_at.microsecond == 123456
    assert back.count() == 2


def test_merge_of_typed_and_text_results(spark):
    saved = spark.createDataFrame(
        [(1, "a", 1, 2, 4, None, None, None), (1, "a", 1, 2, 4, None, None, None), (2, "a", 2, 2, 2, None, None, None)], SAVED_STATS_SCHEMA
    )
    lines = spark.createDataFrame([(3, "p", "a\t1,3,9,3.0,0.0"), (3, "p", "a\t1,3,9,3.0,0.0"), (3, "p", "A \t1,1,1,1.0,0.0")], "run_id bigint, part_file string, line string")
    merged = M.merge_word_statistics(V.once_per_run(V.valid_saved_stats(saved)), V.once_per_run(V.valid_stat_lines(lines)))
    got = as_dict(merged)
    assert got["a"][:3] == (4, 7, 15)
    assert got["A "][:3] == (1, 1, 1)


def test_compressed_input_is_read_line_by_line(spark, scratch):
    import gzip

    os.makedirs(f"{scratch}/gz")
    with gzip.open(f"{scratch}/gz/a.txt.gz", "wb") as fh:
        fh.write(b"one\r\ntwo\nthree\n")
    assert [r.text for r in read_text_lines(spark, f"{scratch}/gz").collect()] == ["one", "two", "three"]


def test_statistics_lines_may_not_end_in_a_line_break(spark):
    line = "w\t1,1,1,1.0,0.0"
    rows = spark.createDataFrame([(line + end,) for end in ["", "\r", "\n", "\r\n"]], "line string")
    got = [r[0] for r in rows.select(F.split("line", "\t")[1].rlike(STATS_VALUE_PATTERN)).collect()]
    assert got == [True, False, False, False]


def test_listed_paths_share_scans_unless_they_overlap(spark, scratch):
    many = [f"/in/{i}.txt" for i in range(1000)]
    assert scans_of_listed_paths(many) == [(many, 1)]
    assert scans_of_listed_paths(["/in/a", "/in/b", "file:/in/a"]) == [(["/in/a", "/in/b"], 1), (["file:/in/a"], 1)]
    assert scans_of_listed_paths(["/in/", "/in/a", "/in/b", "/inside", "/in/a"]) == [(["/in/", "/inside"], 1), (["/in/b"], 1), (["/in/a"], 2)]
    assert scans_of_listed_paths(["/in/x*", "/in/xy", "/out"]) == [(["/in/x*", "/out"], 1), (["/in/xy"], 1)]
    assert scans_of_listed_paths(["in", "/work/in"]) == [(["in"], 1), (["/work/in"], 1)]


def test_folder_and_file_inside_it_count_twice(spark, scratch):
    for name in "abc":
        Path(scratch, "in").mkdir(exist_ok=True)
        Path(scratch, "in", f"{name}.txt").write_text(f"{name}\n")
    read = lambda *paths: sorted(r.text for r in read_text_lines(spark, [f"{scratch}/{p}" for p in paths]).collect())
    assert read("in/a.txt", "in/c.txt") == ["a", "c"]
    assert read("in", "in/a.txt") == ["a", "a", "b", "c"]
    assert read("in", "in/a.txt", "in/b.txt", "in/a.txt") == ["a", "a", "a", "b", "b", "c"]
    assert read("in/*.txt", "in/b.txt") == ["a", "b", "b", "c"]
