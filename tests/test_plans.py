"""Physical plans: one shuffle by word, no Python, pruned and pushed-down scans."""

from __future__ import annotations

import re

from lexstats.plans import corpus as Q
from lexstats.plans import vector_tables as VT


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_plan(spark, tables_medium, capsys):
    plan = _plan(Q.word_statistics(spark, tables_medium), capsys)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert len(re.findall(r"Arguments: hashpartitioning\(word", plan)) == 1
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1
    assert "ReadSchema: struct<text:string>" in plan
    assert "HashAggregate" in plan


def test_date_range_reaches_the_scan(spark, tables_medium, capsys):
    plan = _plan(Q.range_word_statistics(spark, tables_medium), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*written_at", plan)
    assert "ReadSchema: struct<text:string,written_at:timestamp>" in plan


def test_group_filter_reaches_the_scan(spark, tables_medium, capsys):
    plan = _plan(VT.long_vector_sum_all(spark, tables_medium), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*group_key", plan)


def test_frequent_words_scan_once(spark, tables_medium, capsys):
    plan = _plan(Q.frequent_words_approx(spark, tables_medium), capsys)
    assert "Python" not in plan
    # The text is read once, and only summaries are shuffled, never the words.
    assert "Join" not in plan and len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "approx_top_k_combine" in plan and not re.search(r"hashpartitioning\(word", plan)


def test_range_vocabulary_reaches_the_scan(spark, tables_medium, capsys):
    plan = _plan(Q.vocabulary_in_range(spark, tables_medium), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*written_at", plan)
