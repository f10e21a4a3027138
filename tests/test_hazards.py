import datetime as dt
import math
import random

import numpy as np
import pytest

from casebook.plans.hazards import fit_hazards, hazard_ratios, located_hazard_ratios

DAY = dt.date(2025, 1, 1)
SCHEMA = "missing_per_rec string, misstype string, sex string, race string, ethnicity string, d_last_seen date, d_located date"


def record(i, misstype, sex, race, days, located=True):
    seen = DAY - dt.timedelta(days)
    return (f"MP{i}", misstype, sex, race, None, seen, DAY if located else None)


def plain_fit(rows):
    """Climb the partial likelihood record by record."""
    xs = np.array([[r[1] == "Adult", r[2] == "M"] for r in rows], float)
    t = np.array([(DAY - r[5]).days for r in rows])
    event = np.array([r[6] is not None for r in rows])
    risk_sets = [t >= t[i] for i in np.flatnonzero(event)]

    def slope(b):
        total = np.zeros(2)
        for i, risk in zip(np.flatnonzero(event), risk_sets):
            w = np.exp(xs[risk] @ b)
            total += xs[i] - w @ xs[risk] / w.sum()
        return total

    b, h = np.zeros(2), 1e-5
    for _ in range(60):
        curve = -np.array([(slope(b + h * e) - slope(b - h * e)) / (2 * h) for e in np.eye(2)])
        b = b + np.linalg.solve(curve, slope(b))
    return b, np.sqrt(np.diag(np.linalg.inv(curve)))


def test_coefficients_equal_a_fit_over_single_records(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        adult, male = rng.random() < 0.6, rng.random() < 0.5
        days = int(rng.expovariate(0.2 * math.exp(0.7 * adult - 0.4 * male)))
        rows.append(record(i, "Adult" if adult else "??", "M" if male else None, None, days, rng.random() < 0.8))
    coefficients, errors = plain_fit(rows)
    found = {r.dimension: r for r in hazard_ratios(spark.createDataFrame(rows, SCHEMA), DAY).collect()}
    assert set(found) == {"misstype", "sex"}
    for at, name in enumerate(["misstype", "sex"]):
        assert abs(math.log(found[name].hazard_ratio) - coefficients[at]) < 1e-6
        assert abs(found[name].std_error - errors[at]) < 1e-5
    assert found["sex"].records == sum(r[2] == "M" for r in rows)
    assert found["sex"].events == sum(r[2] == "M" and r[6] is not None for r in rows)


def test_labels_without_events_and_runaway_coefficients(spark):
    rows = [record(i, "Adult" if i % 2 else "", "", "", i % 7) for i in range(40)]
    open_men = [record(100 + i, "", "Male", "", 3, False) for i in range(5)]
    found = {r.category: r for r in hazard_ratios(spark.createDataFrame(rows + open_men, SCHEMA), DAY).collect()}
    assert (found["Male"].hazard_ratio, found["Male"].std_error, found["Male"].records, found["Male"].events) == (0.0, None, 5, 0)
    alone = hazard_ratios(spark.createDataFrame(rows, SCHEMA), DAY).collect()
    assert [r.hazard_ratio for r in alone] == [found["Adult"].hazard_ratio]
    # Every woman is located before everybody else, so no finite coefficient is the best.
    first = [record(200 + i, "", "F", "", 0) for i in range(5)] + [r for r in rows if (DAY - r[5]).days > 0]
    found = {r.category: r for r in hazard_ratios(spark.createDataFrame(first + open_men, SCHEMA), DAY).collect()}
    assert found["Female"].hazard_ratio is None and found["Adult"].hazard_ratio is None and found["Male"].hazard_ratio == 0.0


def test_traits_that_always_come_together():
    at_risk, events = np.array([[5.0, 5.0], [2.0, 3.0]]), np.array([[1.0, 1.0], [1.0, 1.0]])
    assert fit_hazards(np.array([[0.0, 0.0], [1.0, 1.0]]), at_risk, events).coefficients is None


def test_no_records(spark):
    assert hazard_ratios(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_stored_cases(spark, folder, request):
    found = located_hazard_ratios(spark, request.getfixturevalue(folder)).collect()
    assert {r.dimension for r in found} == {"misstype", "sex", "race"} and all(r.events <= r.records for r in found)
    assert all(0 < r.hazard_ratio < 100 and 0 < r.std_error < 10 for r in found if r.hazard_ratio)
