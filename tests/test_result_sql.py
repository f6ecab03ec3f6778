"""Each query against the DuckDB SQL stored beside it that states its result."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from lexstats.plans import corpus, earlier_runs, keyed, outputs, vector_tables, word_relations, word_use

SQL_DIR = Path(corpus.__file__).parent / "sql"
MODULES = [corpus, keyed, earlier_runs, vector_tables, outputs, word_relations, word_use]
TABLES = ["corpus_lines", "keyed_records", "stat_lines", "saved_stats", "count_vectors", "weight_vectors"]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


CASES = [p.stem for p in sorted(SQL_DIR.glob("*.sql")) if _query(p.stem) is not None]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.12g}")
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["tables_small", "tables_odd"])
def test_query_matches_result_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    got = Counter(tuple(_norm(x) for x in r) for r in _query(name)(spark, folder).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in _duck(folder).execute((SQL_DIR / f"{name}.sql").read_text()).fetchall())
    assert got == want
