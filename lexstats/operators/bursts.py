"""Bursts: periods in which a word is written about unusually often.

Each word is a sequence of days, each either normal or a burst day. On a burst
day the share of paragraphs with the word is expected to be ``Q = 2P / (1+P)``
instead of its usual share ``P``. Entering a burst costs ``ln(n)`` for ``n``
days; the sequence of states with the least total cost decides. With ``r`` of a
day's ``d`` paragraphs holding the word, calling it a burst day saves

    r * ln(2) - d * ln(1 + P)

so a word needs more than ``ln(n) / ln(2)`` paragraphs to have a burst at all,
which spares most words the search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells (words times days) that are solved together.
_CELLS = 4_000_000


def burst_days(saved: np.ndarray, entry: float) -> np.ndarray:
    """Which days are burst days, for a matrix (words x days) of savings; on a tie as few as possible."""
    n_words, n_days = saved.shape
    # Best savings so far and burst days used, when the last day is normal or a burst day.
    normal, burst = np.zeros(n_words), np.full(n_words, -np.inf)
    normal_days, burst_count = np.zeros(n_words, int), np.zeros(n_words, int)
    ended, began = np.zeros((n_days, n_words), bool), np.zeros((n_days, n_words), bool)
    for day in range(n_days):
        ended[day] = (burst > normal) | ((burst == normal) & (burst_count < normal_days))
        fresh = normal - entry
        began[day] = (fresh > burst) | ((fresh == burst) & (normal_days <= burst_count))
        after = np.where(ended[day], burst, normal), np.where(ended[day], burst_count, normal_days)
        burst = np.where(began[day], fresh, burst) + saved[:, day]
        burst_count = np.where(began[day], normal_days, burst_count) + 1
        normal, normal_days = after
    days = np.zeros((n_words, n_days), bool)
    state = (burst > normal) | ((burst == normal) & (burst_count < normal_days))
    for day in reversed(range(n_days)):
        days[:, day] = state
        state = np.where(state, ~began[day], ended[day])
    return days


def _solved(dates: list, sizes: np.ndarray) -> Callable:
    everything, entry, at = sizes.sum(), math.log(len(sizes)), {d: i for i, d in enumerate(dates)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(_CELLS // len(sizes), 1)
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.iloc[first : first + step]
                held = np.zeros((len(part), len(sizes)), np.int64)
                for row, days in enumerate(part["days"]):
                    held[row, [at[d["day"]] for d in days]] = [d["n"] for d in days]
                share = held.sum(axis=1) / everything
                saved = held * math.log(2) - np.log1p(share)[:, None] * sizes
                days = np.pad(burst_days(saved, entry), ((0, 0), (1, 1))).astype(np.int8)
                change = np.diff(days, axis=1)
                word, start = np.nonzero(change == 1)
                end = np.nonzero(change == -1)[1]
                yield pd.DataFrame({
                    "word": part["word"].to_numpy()[word],
                    "first_day": [dates[i] for i in start],
                    "last_day": [dates[i - 1] for i in end],
                    "para_count": [held[w, a:b].sum() for w, a, b in zip(word, start, end)],
                    "weight": [saved[w, a:b].sum() for w, a, b in zip(word, start, end)],
                })

    return run


def word_bursts(daily: DataFrame) -> DataFrame:
    """``word, first_day, last_day, para_count, weight``: each word's unbroken runs of burst days.

    ``daily`` has ``day, word, para_count``; the row of a day without a word
    (NULL) counts its paragraphs. ``weight`` is what the run saves, without the
    cost of entering it. It is read twice.
    """
    # One row a day: a century of them is a small list.
    sizes = {r["day"]: r["para_count"] for r in daily.where(F.col("word").isNull()).collect()}
    dates = sorted(sizes)
    schema = "word string, first_day date, last_day date, para_count bigint, weight double"
    if not dates:
        return daily.sparkSession.createDataFrame([], schema)
    by_word = daily.where(F.col("word").isNotNull()).groupBy("word")
    days = by_word.agg(F.sum("para_count").alias("all"), F.collect_list(F.struct("day", F.col("para_count").alias("n"))).alias("days"))
    able = days.where(F.col("all") * math.log(2) > math.log(len(dates))).select("word", "days")
    return able.mapInPandas(_solved(dates, np.array([sizes[d] for d in dates], np.int64)), schema)
