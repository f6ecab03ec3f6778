"""Misspellings and shared paragraphs against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa

from lexstats.plans import word_relations
from lexstats.plans.word_relations import misspellings


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_misspellings_of_short_and_long_words(spark):
    # Made-up words of all lengths around the one from which halves are compared.
    rng = random.Random(4)
    words = {"".join(rng.choices("abé😀", k=n)) for n in [*range(1, 9)] * 30 + [62, 63, 64, 65, 66, 200]}
    for word in [w for w in words if len(w) > 60]:
        for _ in range(12):
            i, new = rng.randrange(len(word) + 1), rng.choice("xyz")
            words |= {word[:i] + new + word[i:], word[:i] + word[i + 1 :], word[:i] + new + word[i + 1 :]}
    counts = {w: rng.choice([1, 2, 19, 20, 40, 41, 900]) for w in sorted(words)}
    want = {}
    for w, n in counts.items():
        better = [(-m, v) for v, m in counts.items() if min(len(v), len(w)) >= 4 and m >= 20 * n and _one_edit(v, w)]
        if better:
            m, v = min(better, key=lambda b: (b[0], b[1].encode()))
            want[w] = (n, v, -m)
    got = misspellings(spark.createDataFrame(list(counts.items()), "word string, para_count long")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and any(len(w) > 64 for w in want)


def test_pairs_are_counted_over_many_lists(monkeypatch):
    # So few at a time that lists are counted in several steps, and some steps hold several lists.
    monkeypatch.setattr(word_relations, "_PAIRS", 40)
    rng = random.Random(6)
    lists = [sorted(rng.sample(range(30), rng.choice([0, 1, 2, 5, 25]))) for _ in range(90)]
    batches = [pa.record_batch([pa.array(lists[i : i + 30], pa.list_(pa.int32()))], names=["ids"]) for i in (0, 30, 60)]
    got, rows = Counter(), 0
    for batch in word_relations._count_pairs(iter(batches)):
        rows += batch.num_rows
        for r in batch.to_pylist():
            got[r["a"], r["b"]] += r["both"]
    want = Counter(p for ids in lists for p in combinations(ids, 2))
    assert got == want and rows < want.total()


def test_unplaced_lines_are_added_up_where_their_words_meet(spark, tables_small, capsys):
    word_relations.missing_corpus_job(spark, tables_small).explain()
    plan = capsys.readouterr().out
    # Dealt by line and collection, every task would hold sums for a part of every line.
    assert re.search(r"hashpartitioning\(row#\d+L, \d+\)", plan) and not re.search(r"hashpartitioning\(row#\d+L, \w+#", plan)
