"""Record versions, amendments, history, merges and groups: agreement with
SQL statements, and brute-force replays for what SQL cannot state."""

import datetime as dt
import os

import pandas as pd
import pytest

from casebook.operators.graph import connected_components, follow_links
from casebook.plans import records
from casebook.schema import CASE_UPDATES, MISSING_PERSONS
from tests.helpers import assert_same_rows, duck_rows, norm, rows_of

SQL_CHECKED = [
    "latest_record_versions", "apply_case_updates", "cases_as_of", "kpi_after_updates",
    "duplicate_record_audit", "conflicting_record_versions", "orphan_updates", "update_conflicts",
    "update_activity_monthly",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql_statement(spark, sf01, name):
    job = getattr(records, name)
    sql = getattr(records, name.upper() + "_SQL")
    assert_same_rows(rows_of(job(spark, sf01)), duck_rows(sql, sf01))


def test_apply_case_updates_is_idempotent(spark, sf001):
    a = rows_of(records.apply_case_updates(spark, sf001))
    b = rows_of(records.apply_case_updates(spark, sf001))
    assert_same_rows(a, b)


def test_as_of_after_everything_equals_amended(spark, sf001):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert_same_rows(rows_of(records.cases_as_of(spark, sf001, late)),
                     rows_of(records.apply_case_updates(spark, sf001)))


def _walk(links):
    out = {}
    for start in links:
        seen, node, hops = [start], links[start], 1
        while node in links and node not in seen:
            seen.append(node)
            node = links[node]
            hops += 1
        if node in links:  # revisited: a cycle
            cyc = seen[seen.index(node):]
            out[start] = (min(cyc), None)
        else:
            out[start] = (node, hops)
    return out


def test_follow_links_brute_force(spark):
    # Chains, a long chain, a two-cycle, a self-loop and a tail into a cycle.
    links = {"a": "b", "b": "c", "c": "d", "x": "y", "y": "x", "s": "s", "t": "u", "u": "v", "v": "u"}
    links.update({f"n{i:03d}": f"n{i + 1:03d}" for i in range(40)})
    df = spark.createDataFrame(list(links.items()), "node string, next string")
    got = {r["node"]: (r["end"], r["hops"]) for r in follow_links(df).collect()}
    assert got == _walk(links)


def test_resolve_record_merges_brute_force(spark, sf01):
    ups = pd.read_parquet(os.path.join(sf01, "case_updates.parquet")).drop_duplicates()
    ups = ups[(ups.change_type.str.strip(" ").str.upper() == "MERGE") & ups.merged_into.notna()]
    ups = ups.sort_values(["updated_at", "update_id"]).groupby("missing_per_rec").tail(1)
    expected = _walk(dict(zip(ups.missing_per_rec, ups.merged_into)))
    got = {r[0]: (r[1], r[2]) for r in rows_of(records.resolve_record_merges(spark, sf01))}
    assert got == expected


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_brute_force(spark):
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("q", "r"), ("z", "q"), ("m", "m"), ("k", "nope")]
    edges += [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(30)]
    nodes = sorted({x for e in edges for x in e if x != "nope"} | {"lonely"})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    ).collect()
    exp = _components(nodes, edges)
    assert {r["node"]: r["component"] for r in got} == {n: v[0] for n, v in exp.items()}


def test_case_groups_brute_force(spark, sf01):
    mp = pd.read_parquet(os.path.join(sf01, "missing_persons.parquet"))
    ups = pd.read_parquet(os.path.join(sf01, "case_updates.parquet"))
    nodes = sorted(set(mp.missing_per_rec))
    edges = []
    for _, g in mp[mp.incident_num.notna()].groupby("incident_num"):
        recs = sorted(set(g.missing_per_rec))
        edges += [(recs[0], r) for r in recs[1:]]
    m = ups[(ups.change_type.str.strip(" ").str.upper() == "MERGE") & ups.merged_into.notna()]
    edges += list(zip(m.missing_per_rec, m.merged_into))
    exp = _components(nodes, edges)
    got = {r[0]: (r[1], r[2]) for r in rows_of(records.case_groups(spark, sf01))}
    assert got == exp


def _history_brute_force(mp: pd.DataFrame, ups: pd.DataFrame):
    cols = records.HISTORY_COLUMNS
    ups = ups.drop_duplicates().copy()
    ups["ct"] = ups.change_type.str.strip(" ").str.upper()
    out = []
    for rec, rows in mp.drop_duplicates().groupby("missing_per_rec"):
        first = rows.extracted_at.min()
        u = ups[ups.missing_per_rec == rec]
        closes = u[u.ct.isin(["DELETE", "MERGE"]) & (u.updated_at >= first)].updated_at
        close = closes.min() if len(closes) else None
        instants = sorted(set(rows.extracted_at) | set(u[u.ct == "SET"].updated_at))
        state, hist = None, []
        for t in instants:
            if t < first or (close is not None and t >= close):
                continue
            v = rows[rows.extracted_at == t]
            new = dict(state) if state else {}
            if len(v):
                new = {c: v.iloc[0][c] for c in cols}
            s = u[(u.ct == "SET") & (u.updated_at == t) & u.field.isin(cols)].sort_values("update_id")
            for _, x in s.iterrows():
                new[x.field] = x.new_value
            new = {c: (None if pd.isna(new[c]) else new[c]) for c in cols}
            if new != state:
                hist.append([t, new])
                state = new
        for i, (t, st) in enumerate(hist):
            end = hist[i + 1][0] if i + 1 < len(hist) else close
            out.append((rec, t, end, *[st[c] for c in cols]))
    return out


def test_case_history_brute_force(spark, sf001):
    mp = pd.read_parquet(os.path.join(sf001, "missing_persons.parquet"))
    ups = pd.read_parquet(os.path.join(sf001, "case_updates.parquet"))
    expected = [tuple(norm(None if (x is pd.NaT) else (x.to_pydatetime() if hasattr(x, "to_pydatetime") else x))
                      for x in r) for r in _history_brute_force(mp, ups)]
    assert_same_rows(rows_of(records.case_history(spark, sf001)), expected)
    # Any number of blocks gives the same history; with many, most records lie across borders.
    cases, updates = spark.read.parquet(os.path.join(sf001, "missing_persons.parquet")), spark.read.parquet(
        os.path.join(sf001, "case_updates.parquet"))
    for blocks in [1, 7, 150]:
        assert_same_rows(rows_of(records.record_history(cases, updates, blocks)), expected)
    # So does any limit from which records count as long.
    for long_record in [0, 2]:
        assert_same_rows(rows_of(records.record_history(cases, updates, long_record=long_record)), expected)


def test_history_shuffles_its_rows_once(spark):
    cases, updates = spark.createDataFrame([], MISSING_PERSONS), spark.createDataFrame([], CASE_UPDATES)
    plan = records.record_history(cases, updates)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_dates_are_read_once_per_state(spark):
    history = spark.createDataFrame([], "missing_per_rec string, valid_from timestamp, valid_to timestamp, date_last_seen string, date_located string")
    plan = records.month_end_status(history)._jdf.queryExecution().optimizedPlan().toString()
    repeated, _, states = plan.partition("Generate explode")
    assert "date_last_seen" in states and "date_last_seen" not in repeated


def test_history_on_made_up_rows(spark):
    t = [dt.datetime(2020, 1, d) for d in range(1, 8)]
    base = ["R1", "I1", "2020-01-01", "2020-01-01", None, None, "White", "M", "Adult", "No", "No", "No", "No", "PCT-01"]
    cases = spark.createDataFrame(
        [tuple(base + [t[1]]), tuple(base + [t[1]]), tuple(base[:4] + ["2020-01-05"] + base[5:] + [t[4]])],
        MISSING_PERSONS,
    )
    ups = spark.createDataFrame(
        [
            (1, "R1", "SET", "sex", "F", None, "manual_fix", t[0]),  # before the first export: ignored
            (2, "R1", "set ", "race", "Black", None, "detective", t[2]),
            (3, "R1", "SET", "race", "Asian", None, "detective", t[2]),  # same instant, greater id wins
            (3, "R1", "SET", "race", "Asian", None, "detective", t[2]),  # delivered twice
            (4, "R1", "SET", "sex", "M", None, "manual_fix", t[3]),  # no change: no new state
            (5, "R1", "DELETE", None, None, None, "records_unit", t[5]),
            (6, "R1", "SET", "sex", "F", None, "manual_fix", t[6]),  # after the close: ignored
        ],
        CASE_UPDATES,
    )
    for blocks in [1, 6]:  # six: an instant or two per block
        got = rows_of(records.record_history(cases, ups, blocks).orderBy("valid_from"))
        assert [(r[1], r[2], r[8], r[6]) for r in got] == [
            (t[1], t[2], "White", None),
            (t[2], t[4], "Asian", None),
            (t[4], t[5], "White", "2020-01-05"),  # a new export version replaces the whole state
        ]


def test_late_updates_for_any_number_of_blocks(spark):
    # One outlying id, and a latest instant that all later ids are measured against.
    day = lambda d: dt.datetime(2024, 1, d)
    ids = [(1, day(5)), (2, day(3)), (3, day(5)), (4, day(9)), (5, day(8)), (10**12, day(9)), (10**12 + 1, day(1))]
    ups = spark.createDataFrame(ids, "update_id long, updated_at timestamp")
    for blocks in [1, 3, 7]:
        late = records._late_flags(ups, blocks).where("_late").select("update_id")
        assert sorted(r[0] for r in late.collect()) == [2, 5, 10**12 + 1]


def test_amendments_on_made_up_rows(spark):
    t = [dt.datetime(2024, 5, d) for d in range(1, 9)]
    row = lambda rec, sex, at: (rec, "I1", "2024-05-01", "2024-05-01", None, None, "White", sex, "Adult", *["No"] * 4, "PCT-01", at)
    cases = spark.createDataFrame(
        [row("A", "M", t[1]), row("A", "X", t[5]), row("B", "M", t[1]), row("C", "M", t[1]), row("D", "M", t[1])], MISSING_PERSONS)
    ups = spark.createDataFrame(
        [
            (1, "A", "SET", "race", "Black", None, None, t[3]),
            (2, "A", " set", "race", None, None, None, t[3]),  # same instant, greater id: cleared
            (3, "A", "SET", "date_located", "2024-05-03", None, None, t[2]),
            (4, "B", "delete ", None, None, None, None, t[0]),
            (5, "B", "SET", "sex", "F", None, None, t[7]),  # stays deleted
            (6, "C", "MERGE", None, None, "A", None, t[2]),
            (7, "nowhere", "SET", "sex", "F", None, None, t[2]),
        ],
        CASE_UPDATES,
    )
    got = records.amended_cases(cases, ups).select("missing_per_rec", "sex", "race", "date_located", "last_update_at")
    assert sorted(rows_of(got)) == [("A", "X", None, "2024-05-03", t[3]), ("D", "M", "White", None, None)]
