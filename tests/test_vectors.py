"""Vector building, reading, comparing, printing and position-wise sums."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lexstats.functions.vectors import (
    double_vector_equals,
    format_vector,
    long_vector_equals,
    pack_double_vector,
    pack_long_vector,
    vector_element,
    vector_length,
)
from lexstats.operators.vectors import first_equal_ids, ragged_groups, vector_sums

LONG = "k string, vec array<bigint>"
DOUBLE = "k string, vec array<double>"


def _sums(spark, rows, schema, kind, keys=("k",)):
    df = spark.createDataFrame(rows, schema)
    out = vector_sums(df, list(keys), "vec", kind=kind)
    return {r["k"]: r.vec for r in out.collect()} if keys else out.collect()[0].vec


def test_long_sums(spark):
    got = _sums(spark, [("a", [1, 2, 4]), ("a", [1, 3, 9]), ("b", None), ("c", []), ("c", None), ("d", [1, 2]), ("d", [1])], LONG, "long")
    assert got == {"a": [2, 5, 13], "b": [], "c": [], "d": None}


def test_double_sums_follow_ieee(spark):
    inf, nan = float("inf"), float("nan")
    got = _sums(spark, [("a", [0.5, 1.0]), ("a", [0.25, -1.0]), ("b", [inf, 1.0]), ("b", [1.0, nan]), ("c", [inf]), ("c", [-inf])], DOUBLE, "double")
    assert got["a"] == [0.75, 0.0]
    assert got["b"][0] == inf and math.isnan(got["b"][1])
    assert math.isnan(got["c"][0])


def test_ungrouped_sum_of_nothing_is_one_empty_row(spark):
    df = spark.createDataFrame([], LONG)
    rows = vector_sums(df, [], "vec", kind="long").collect()
    assert len(rows) == 1 and rows[0].vec == []


def test_fixed_width_sum(spark):
    df = spark.createDataFrame([("a", [1, 2, 3]), ("a", [4, 5, 6])], LONG)
    assert vector_sums(df, ["k"], "vec", kind="long", width=3).first().vec == [5, 7, 9]


def test_long_sum_overflow_fails(spark):
    big = 2**62
    df = spark.createDataFrame([("a", [big]), ("a", [big]), ("a", [big])], LONG)
    with pytest.raises(Exception):
        vector_sums(df, ["k"], "vec", kind="long").collect()


def test_long_sum_is_exact_whatever_the_order(spark):
    big = 2**62
    df = spark.createDataFrame([("a", [big]), ("a", [big]), ("a", [-big])], LONG).repartition(3)
    assert vector_sums(df, ["k"], "vec", kind="long").first().vec == [big]


def test_ragged_groups(spark):
    df = spark.createDataFrame([("a", [1]), ("a", [1, 2]), ("a", [3]), ("a", None), ("b", [1]), ("c", None)], LONG)
    rows = ragged_groups(df, "k", "vec").collect()
    assert [(r.k, r.min_len, r.max_len, r.lengths, r.vectors) for r in rows] == [("a", 1, 2, 2, 3)]


def test_equality(spark):
    df = spark.createDataFrame(
        [([1], [1, 2], [0.0], [-0.0]), ([1], None, [float("nan")], [float("nan")])],
        "a array<bigint>, b array<bigint>, x array<double>, y array<double>",
    )
    rows = df.select(
        long_vector_equals("a", "b").alias("ab"),
        long_vector_equals("a", "a").alias("aa"),
        double_vector_equals("x", "y").alias("xy"),
    ).collect()
    assert [(r.ab, r.aa, r.xy) for r in rows] == [(False, True, True), (False, True, False)]


def test_pack_unpack_and_format(spark):
    df = spark.createDataFrame([(2, 5, 13, 0.5, -0.0), (None, 1, 1, float("nan"), float("inf"))], "p bigint, t bigint, s bigint, m double, v double")
    rows = df.select(
        pack_long_vector("p", "t", "s").alias("lv"),
        pack_double_vector("m", "v").alias("dv"),
    ).select(
        "lv",
        format_vector("lv").alias("lt"),
        format_vector("dv").alias("dt"),
        vector_length("lv").alias("n"),
        vector_element("lv", 2).alias("e2"),
        vector_element("lv", 3).alias("e3"),
    ).collect()
    assert (rows[0].lv, rows[0].lt, rows[0].n, rows[0].e2, rows[0].e3) == ([2, 5, 13], "2,5,13", 3, 13, None)
    assert [float(x) for x in rows[0].dt.split(",")] == [0.5, -0.0] and rows[0].dt.split(",")[1].startswith("-")
    assert rows[1].lv is None and rows[1].lt is None and rows[1].n is None
    assert rows[1].dt == "NaN,Infinity"
    empty = spark.createDataFrame([([],)], "v array<bigint>").select(format_vector("v").alias("t")).first()
    assert empty.t == ""


def test_first_equal_ids(spark):
    longs = spark.createDataFrame([(5, [1, 2]), (3, [1, 2]), (9, []), (4, []), (7, None), (8, [2, 1])], "vec_id bigint, vec array<bigint>")
    got = {r.vec_id: r.first_equal_id for r in first_equal_ids(longs, kind="long").collect()}
    assert got == {5: 3, 3: 3, 9: 4, 4: 4, 8: 8}
    nan = float("nan")
    doubles = spark.createDataFrame(
        [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [nan]), (4, [nan]), (5, [float("inf")]), (6, [float("inf")])],
        "vec_id bigint, vec array<double>",
    )
    got = {r.vec_id: r.first_equal_id for r in first_equal_ids(doubles, kind="double").collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5}


def test_sums_on_table_match_brute_force(spark, tables_small):
    from lexstats.plans import vector_tables as VT

    rows = spark.read.parquet(f"{tables_small}/count_vectors.parquet").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.group_key, []).append(r.vec)
    expected = {}
    for k, vecs in groups.items():
        present = [v for v in vecs if v is not None]
        lens = {len(v) for v in present}
        if not present or lens == {0}:
            expected[k] = []
        elif len(lens) > 1:
            expected[k] = None
        else:
            expected[k] = [sum(col) for col in zip(*present)]
    got = {r.group_key: r.vec for r in VT.long_vector_sum(spark, tables_small).collect()}
    assert got == expected
    assert VT.long_vector_sum_all(spark, tables_small).first().vec == expected.get("g-all", [])


def test_double_vector_text_reads_back_bit_identical(spark, tables_odd):
    import struct

    from lexstats.plans import vector_tables as VT

    texts = {r.vec_id: r.vec_text for r in VT.format_double_vector(spark, tables_odd).collect()}
    vecs = {r.vec_id: r.vec for r in spark.read.parquet(f"{tables_odd}/weight_vectors.parquet").collect()}
    assert set(texts) == set(vecs)

    def bits(x: float) -> bytes:
        return b"nan" if math.isnan(x) else struct.pack(">d", x)

    for vid, vec in vecs.items():
        text = texts[vid]
        if vec is None:
            assert text is None
        elif not vec:
            assert text == ""
        else:
            assert [bits(float(t)) for t in text.split(",")] == [bits(x) for x in vec]


def test_first_equal_ids_with_one_value_copied_across_a_third(spark, capsys):
    # A third of the made-up vectors are copies of one value; the rest are unique.
    rows = [(i, [7, 7, 7] if i % 3 == 0 else [i, i + 1]) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id bigint, vec array<bigint>")
    out = first_equal_ids(df, kind="long")
    got = {r.vec_id: r.first_equal_id for r in out.collect()}
    assert got == {i: (0 if i % 3 == 0 else i) for i in range(3000)}
    capsys.readouterr()
    out.explain()
    assert "BroadcastExchange" in capsys.readouterr().out


@pytest.mark.parametrize("kind, name", [("long", "count_vectors"), ("double", "weight_vectors")])
def test_first_equal_ids_shuffles_no_vectors(spark, tables_medium, capsys, kind, name):
    out = first_equal_ids(spark.read.parquet(f"{tables_medium}/{name}.parquet"), kind=kind)
    out.collect()
    capsys.readouterr()
    out.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 2
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("hashpartitioning(vec" in line for line in shuffled)
