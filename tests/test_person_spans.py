import datetime as dt
import random
import uuid


from casebook.plans.person_spans import persons_between, persons_by_months, persons_by_span, summarise_days
from casebook.sources.store import store_for

SCHEMA = "person string, reported_on date"


def test_every_span_and_later_days(spark):
    rng = random.Random(3)
    day = lambda i: dt.date(2020, 1, 15) + dt.timedelta(i)
    rows = [(f"P{int(3000 * rng.random() ** 2)}", day(i)) for i in (rng.randrange(400) for _ in range(9000)) if not 80 < i < 150]
    store = store_for(spark, "spans_test", uuid.uuid4().hex)
    early = [r for r in rows if r[1] < day(300)]
    before = {r.reported_on: bytes(r.persons) for r in summarise_days(store, spark.createDataFrame(early, SCHEMA)).collect()}
    summaries = summarise_days(store, spark.createDataFrame(rows, SCHEMA))
    after = {r.reported_on: bytes(r.persons) for r in summaries.collect()}
    assert len(after) == len({d for _, d in rows}) and all(after[d] == s for d, s in before.items())
    version = store.current()
    assert summarise_days(store, spark.createDataFrame(rows[::-1], SCHEMA)).count() == len(after) and store.current() == version
    found = {(r.from_mon, r.to_mon): r.persons_est for r in persons_by_months(summaries).collect()}
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(14)]
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    off = []
    for (a, b), estimate in found.items():
        exact = len({p for p, d in rows if a <= d.replace(day=1) <= b})
        assert (estimate == 0) == (exact == 0)
        off.append(abs(estimate - exact) / max(exact, 1))
    assert max(off) < 0.1 and sum(o < 0.05 for o in off) >= 0.95 * len(off)
    exact = len({p for p, d in rows if day(10) <= d <= day(33)})
    assert abs(persons_between(summaries, str(day(10)), str(day(33))).first()[0] / exact - 1) < 0.05
    assert persons_between(summaries, "1999-01-01", "1999-02-01").first()[0] == 0


def test_stored_cases_and_none(spark, sf001):
    found = persons_by_span(spark, sf001)
    assert found.where("persons_est < 0 or from_mon > to_mon").count() == 0 and found.count() > 1000
    empty = summarise_days(store_for(spark, "spans_none", uuid.uuid4().hex), spark.createDataFrame([], SCHEMA))
    assert persons_by_months(empty).count() == 0
