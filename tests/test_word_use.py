"""Quantiles of word counts and bursts of words against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, product

import numpy as np
import pytest

from lexstats.operators.bursts import burst_days, word_bursts
from lexstats.plans import corpus, word_use


@pytest.mark.parametrize("scale", ["tables_small", "tables_odd"])
def test_quantiles_of_word_counts(spark, request, scale):
    folder = request.getfixturevalue(scale)
    counts = defaultdict(list)
    for r in corpus.term_frequencies(spark, folder).collect():
        counts[r.word].append(r.tf)
    at = lambda values, q: sorted(values)[math.ceil(q * len(values) / 1000) - 1]
    want = {w: (len(c), at(c, 500), at(c, 990)) for w, c in counts.items()}
    for runs in (1, 3):
        got = word_use.word_count_quantiles(spark, folder, runs).collect()
        assert {r.word: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def _cheapest(held: list[int], sizes: list[int]) -> tuple[int, ...]:
    """The best of all sequences of states, tried one by one with the costs as they are defined."""
    share = sum(held) / sum(sizes)
    term = lambda n, s: 0 if n == 0 else n * math.log(s)
    cost = lambda r, d, s: -(term(r, s) + term(d - r, 1 - s))
    best = None
    for states in product((0, 1), repeat=len(sizes)):
        days = sum(cost(r, d, 2 * share / (1 + share) if s else share) for r, d, s in zip(held, sizes, states))
        entries = sum(b > a for a, b in zip((0, *states), states))
        total = round(days + entries * math.log(len(sizes)), 9), sum(states)
        if best is None or total < best[0]:
            best = total, states
    return best[1]


def test_bursts_have_the_least_cost(spark):
    rng = random.Random(11)
    sizes = [30, 41, 25, 30, 60, 12, 33, 30]
    first = date(2026, 2, 1)
    words = {f"w{i}": [min(d, rng.randrange(3) + (rng.randrange(30) if rng.random() < 0.3 else 0)) for d in sizes] for i in range(40)}
    words |= {"always": sizes, "once": [0, 0, 1, 0, 0, 0, 0, 0]}
    # Days without paragraphs are no days: every second date is left out.
    days = [first + timedelta(days=2 * i) for i in range(len(sizes))]
    rows = [(d, None, n) for d, n in zip(days, sizes)] + [(d, w, n) for w, held in words.items() for d, n in zip(days, held) if n]
    got = {(r.word, r.first_day): (r.last_day, r.para_count) for r in word_bursts(spark.createDataFrame(rows, "day date, word string, para_count long")).collect()}
    want = {}
    for w, held in words.items():
        for burst, run in groupby(enumerate(_cheapest(held, sizes)), key=lambda s: s[1]):
            at = [i for i, _ in run]
            if burst:
                want[w, days[at[0]]] = days[at[-1]], sum(held[i] for i in at)
    assert got == want and len(want) > 10


def test_planted_burst_comes_back(spark, scratch):
    rows = [(date(2026, 1, 1) + timedelta(days=i), w, n) for i in range(90) for w, n in ((None, 200), ("storm", 40 if 30 <= i < 37 else 2), ("rain", 5))]
    found = word_bursts(spark.createDataFrame(rows, "day date, word string, para_count long")).collect()
    assert [(r.word, r.first_day, r.last_day, r.para_count) for r in found] == [("storm", date(2026, 1, 31), date(2026, 2, 6), 280)]
    share = (40 * 7 + 2 * 83) / (200 * 90)
    burst = 2 * share / (1 + share)
    assert math.isclose(found[0].weight, 7 * (40 * math.log(burst / share) + 160 * math.log((1 - burst) / (1 - share))), rel_tol=1e-9)


def test_ties_take_the_fewest_burst_days():
    # Entering costs exactly what the days save, or a free day could be added.
    assert not burst_days(np.array([[1.0, 1.0, -5.0]]), 2.0).any()
    assert burst_days(np.array([[3.0, 0.0, -5.0, 0.0, 3.0]]), 2.0).tolist() == [[True, False, False, False, True]]


def test_bursts_of_an_empty_corpus(spark):
    assert word_bursts(spark.createDataFrame([], "day date, word string, para_count long")).count() == 0
