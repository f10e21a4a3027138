import calendar
import datetime as dt
import random
from itertools import combinations
from math import log

import numpy as np
import pytest

from casebook.plans.level_shifts import best_division, level_periods, precinct_level_shifts


def cost(counts, days, starts):
    total = 2 * log(len(counts)) * len(starts)
    for a, b in zip(starts, [*starts[1:], len(counts)]):
        rate = sum(counts[a:b]) / sum(days[a:b])
        total += sum(2 * x * log(x / (rate * d)) for x, d in zip(counts[a:b], days[a:b]) if x)
    return total


def every_division(n, shortest):
    for k in range(n // shortest):
        for inner in combinations(range(shortest, n - shortest + 1), k):
            starts = [0, *inner]
            if all(b - a >= shortest for a, b in zip(starts, [*starts[1:], n])):
                yield starts


@pytest.mark.parametrize("seed", range(25))
def test_best_of_all_divisions(seed):
    rng = random.Random(seed)
    n = rng.choice([6, 11, 12, 15, 19, 24])
    level = rng.choice([0.5, 4, 30])
    counts = [int(np.random.default_rng(seed * 100 + i).poisson(level * (1 if i < n // 2 else rng.choice([1, 2, 4])))) for i in range(n)]
    if seed % 5 == 0:
        counts = counts[: n // 2] + [0] * (n - n // 2)
    days = [rng.choice([28, 30, 31]) for _ in range(n)]
    choices = [s for s in every_division(n, 6)] if n >= 12 else [[0]]
    best = min(choices, key=lambda s: (round(cost(counts, days, s), 7), len(s), s))
    assert best_division(np.array(counts), np.array(days)) == best


def test_ties_go_to_the_earlier_start():
    counts, days = np.array([0] * 6 + [50] * 6 + [0] * 6), np.full(18, 30)
    assert best_division(counts, days) == [0, 6, 12]
    assert best_division(np.zeros(30, int), np.full(30, 30)) == [0]


def test_periods_of_made_up_precincts(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(24)]
    rows = [("P1", m, 30 if i < 12 else 90) for i, m in enumerate(months)] + [(None, months[3], 2)]
    found = {(r.precinct, r.from_mon): r for r in level_periods(spark.createDataFrame(rows, "precinct string, mon date, reports long")).collect()}
    assert set(found) == {("P1", months[0]), ("P1", months[12]), (None, months[0])}
    later = found["P1", months[12]]
    assert (later.to_mon, later.reports) == (months[23], 1080) and abs(later.change_pct - (3 * 366 / 365 - 1) * 100) < 1e-9
    assert found["P1", months[0]].change_pct is None and found[None, months[0]].to_mon == months[23]
    assert found[None, months[0]].reports_per_day == 2 / sum(calendar.monthrange(m.year, m.month)[1] for m in months)


def test_no_reports(spark):
    assert level_periods(spark.createDataFrame([], "precinct string, mon date, reports long")).count() == 0


def test_stored_cases(spark, sf01):
    found = precinct_level_shifts(spark, sf01).collect()
    assert len({r.precinct for r in found}) > 40 and len({r.to_mon for r in found}) > 1
    assert all(r.from_mon <= r.to_mon for r in found)
