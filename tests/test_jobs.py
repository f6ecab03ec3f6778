"""End-to-end jobs over files the tests write themselves."""

from __future__ import annotations

import json
import os

import pytest

from lexstats.operators import moments as M
from lexstats.plans import jobs as J
from lexstats.plans import outputs as O
from lexstats.plans.tables import table
from lexstats.sources.stats_files import read_stats_text
from tests.helpers import as_dict, texts

FOUR_LINES = b"The cat, the dog.\nthe THE the cat\n\nDog--bird? the\n"


def _write(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_word_statistics_job_on_text_files(spark, scratch):
    a = _write(f"{scratch}/in/one/a.txt", FOUR_LINES[:34])
    _write(f"{scratch}/in/two/b.txt", FOUR_LINES[34:])
    result = J.run_word_statistics_job(spark, f"{a},{scratch}/in/two", f"{scratch}/out")
    assert result.counters == {"input_documents": 4, "output_words": 8, "input_words": 4}
    lines = spark.read.text(f"{scratch}/out").collect()
    assert sum(1 for r in lines if r.value.startswith("the\t")) == 1
    got = as_dict(read_stats_text(spark, f"{scratch}/out").select(*M.STATISTIC_COLUMNS))
    assert got["the"][:3] == (3, 6, 14) and got["the"][4] == 14 / 3 - 4.0
    with open([os.path.join(f"{scratch}/out/_counters", f) for f in os.listdir(f"{scratch}/out/_counters") if f.endswith(".json")][0]) as fh:
        assert json.loads(fh.readline()) == result.counters


def test_job_refuses_existing_output_before_reading(spark, scratch):
    os.makedirs(f"{scratch}/out")
    with pytest.raises(FileExistsError):
        J.run_word_statistics_job(spark, f"{scratch}/missing-input", f"{scratch}/out")


def test_keyed_job_counts_text_only(spark, scratch):
    p = _write(f"{scratch}/in/k.tsv", b"k\ta\tb\nnotab\n\tv\n\nk\ta\n")
    result = J.run_keyed_word_statistics_job(spark, p, f"{scratch}/out")
    got = as_dict(read_stats_text(spark, f"{scratch}/out").select(*M.STATISTIC_COLUMNS))
    assert {w: v[:3] for w, v in got.items()} == {"a": (2, 2, 2), "b": (1, 1, 1), "v": (1, 1, 1)}
    assert result.counters == {"input_documents": 5, "output_words": 4, "input_words": 3}


def test_table_jobs_match_queries(spark, tables_small, scratch):
    from lexstats.plans import corpus as Q
    from lexstats.plans import keyed as K

    job = O.word_statistics_job(spark, tables_small)
    query = Q.word_statistics(spark, tables_small)
    assert job.exceptAll(query).count() == 0 and query.exceptAll(job).count() == 0
    kjob = O.keyed_word_statistics_job(spark, tables_small)
    kquery = K.keyed_word_statistics(spark, tables_small)
    assert kjob.exceptAll(kquery).count() == 0 and kquery.exceptAll(kjob).count() == 0


def test_merge_jobs_quarantine_rejects(spark, tables_small, scratch):
    lines = table(spark, tables_small, "stat_lines")
    merged = J.run_merge_stat_lines_job(spark, lines, f"{scratch}/m", f"{scratch}/q")
    quarantine = spark.read.parquet(f"{scratch}/q")
    from lexstats.operators import validation as V

    assert quarantine.count() + V.valid_stat_lines(lines).count() == lines.count()
    assert merged.count() == V.valid_stat_lines(lines).select("word").distinct().count()
    saved = table(spark, tables_small, "saved_stats")
    J.run_merge_saved_stats_job(spark, saved, f"{scratch}/m2", f"{scratch}/q2")
    q2 = spark.read.parquet(f"{scratch}/q2")
    assert q2.count() == V.saved_stats_rejects(saved).count()
    assert set(q2.columns) == set(saved.columns) | {"reason"}


def test_table_conversion_replaces_on_rerun(spark, tables_small, scratch):
    lines = table(spark, tables_small, "stat_lines")
    from lexstats.sources.committed import read_committed, write_committed

    # A run stopped half-way leaves an uncommitted attempt that readers never see.
    lines.limit(3).write.parquet(f"{scratch}/t/_attempt-stopped")
    first = J.run_stat_lines_to_table_job(spark, lines, f"{scratch}/t", f"{scratch}/q").count()
    second = J.run_stat_lines_to_table_job(spark, lines, f"{scratch}/t", f"{scratch}/q").count()
    quarantined = read_committed(spark, f"{scratch}/q").count()
    assert first == second and first + quarantined == lines.count()
    write_committed(lines.limit(2), f"{scratch}/other")
    write_committed(lines.limit(5), f"{scratch}/other")
    assert read_committed(spark, f"{scratch}/other").count() == 5


def test_chained_job_equals_merge_of_parts(spark, tables_small):
    from lexstats.plans import corpus as Q
    from lexstats.plans import earlier_runs as E

    chained = O.chained_statistics_job(spark, tables_small)
    expected = M.merge_word_statistics(Q.word_statistics(spark, tables_small), E.merged_stat_lines(table(spark, tables_small, "stat_lines")))
    assert chained.exceptAll(expected).count() == 0 and expected.exceptAll(chained).count() == 0


def test_sorted_files_are_each_ordered(spark, tables_small, scratch):
    from lexstats.sources.stats_files import write_stats_text
    from lexstats.plans import corpus as Q

    write_stats_text(Q.word_statistics(spark, tables_small), f"{scratch}/s", files=8, sort_within=True)
    parts = sorted(f for f in os.listdir(f"{scratch}/s") if f.startswith("part-"))
    assert len(parts) == 8
    seen = 0
    for f in parts:
        with open(f"{scratch}/s/{f}", encoding="utf-8") as fh:
            words = [ln.split("\t", 1)[0].encode("utf-8") for ln in fh.read().split("\n") if ln]
        assert words == sorted(words)
        seen += len(words)
    assert seen == Q.word_statistics(spark, tables_small).count()


def test_statistics_in_memory_merge(spark):
    a = M.word_statistics(texts(spark, ["x y", "x"]))
    b = M.word_statistics(texts(spark, ["x x"]))
    assert as_dict(M.merge_word_statistics(a, b))["x"][:3] == (3, 4, 6)


def test_command_line_reports_counters_and_fails_on_existing_output(spark, scratch, capsys):
    from lexstats import cli

    src = _write(f"{scratch}/in.txt", FOUR_LINES)
    assert cli.main(["word-statistics", "--input", src, "--output", f"{scratch}/out"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"input_documents": 4, "output_words": 8, "input_words": 4}
    assert cli.main(["word-statistics", "--input", src, "--output", f"{scratch}/out"]) == 1
    assert "already exists" in capsys.readouterr().err


def test_command_line_keyed_and_merge_jobs(spark, tables_small, scratch, capsys):
    from lexstats import cli

    keyed = _write(f"{scratch}/k.tsv", b"k\ta a\nnotab\n\tb\n")
    assert cli.main(["keyed-word-statistics", "--input", keyed, "--output", f"{scratch}/kout"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"input_documents": 3, "output_words": 2, "input_words": 2}
    lines = f"{tables_small}/stat_lines.parquet"
    assert cli.main(["merge-stat-lines", "--input", lines, "--output", f"{scratch}/m", "--quarantine", f"{scratch}/q"]) == 0
    rows = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["rows"]
    assert rows == spark.read.parquet(f"{scratch}/m").count() > 0
