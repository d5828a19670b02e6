"""Estimates within their stated error, contact clusters against a union-find, forecasts."""

from __future__ import annotations

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from rollcall.operators import changes, clusters, current, estimates, forecast
from rollcall.schema import CURRENT_SCHEMA, SOURCE_COLUMNS
from rollcall.sources.tables import load_history


@pytest.fixture(scope="module")
def history(spark):
    return load_history(spark, data_root("odd"))


def test_distinct_voters_within_two_percent(history):
    exact = {
        r.county_id: r.n
        for r in history.filter("county_id IS NOT NULL")
        .groupBy("county_id").agg(F.countDistinct("ncid").alias("n")).collect()
    }
    for r in estimates.approx_distinct_voters_by_county(history).collect():
        e = exact[r.county_id]
        assert abs(r.voters - e) <= (5 if e < 250 else 0.02 * e)


def test_quartiles_within_rank_error(history):
    cur = current.current_view(history).filter("birth_year IS NOT NULL")
    years = collections.defaultdict(list)
    for r in cur.select("county_id", "birth_year").collect():
        years[r.county_id].append(r.birth_year)
    for r in estimates.approx_birth_year_quantiles(cur).collect():
        ys = years[r.county_id]
        for f, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert q in ys
            assert sum(y < q for y in ys) <= (f + 0.01) * len(ys)
            assert sum(y <= q for y in ys) >= (f - 0.01) * len(ys)


def test_top_streets_are_the_largest(history):
    cur = current.current_view(history)
    counts = collections.defaultdict(collections.Counter)
    for r in cur.filter("street_name <> '' AND county_id IS NOT NULL").select("county_id", "street_name").collect():
        counts[r.county_id][r.street_name] += 1
    got = collections.defaultdict(dict)
    for r in estimates.top_streets(cur, 10).collect():
        got[r.county_id][r.street_name] = r.voters
    for county, c in counts.items():
        ranked = sorted(c.values(), reverse=True)
        c10 = ranked[min(9, len(ranked) - 1)]
        assert all(c[s] == v and v >= c10 for s, v in got[county].items())
        assert all(s in got[county] for s, v in c.items() if v > c10)


def _rows(spark, people):
    out = []
    for key, phone, zip_code, address in people:
        v = dict.fromkeys(SOURCE_COLUMNS)
        v.update(ncid=key, full_phone_number=phone, zip_code=zip_code, res_street_address=address)
        street = None if address is None else ("MAIN" if "  " in address else "")
        out.append((*[v[c] for c in SOURCE_COLUMNS], street))
    return spark.createDataFrame(out, CURRENT_SCHEMA)


def union_find(people):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    groups = collections.defaultdict(list)
    for key, phone, zip_code, address in people:
        if key is None:
            continue
        find(key)
        if phone is not None and phone.strip() != "":
            groups[("p", phone)].append(key)
        if address is not None and "  " in address:
            groups[("a", zip_code, address)].append(key)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for k in list(parent):
        comps[find(k)].append(k)
    return {k: (min(c), len(c)) for c in comps.values() if len(c) > 1 for k in c}


def test_contact_clusters_match_union_find(spark):
    # Invented contact details for the test: a chain that needs several rounds, a blank
    # phone that links nobody, an unparsable address, a null zip that is still shared.
    people = [
        ("A", "111", "27000", "1  OAK ST  "),
        ("B", "222", "27000", "1  OAK ST  "),
        ("C", "222", "27001", "9  ELM ST  "),
        ("D", "333", "27001", "9  ELM ST  "),
        ("E", "333", None, "5  PINE CT  "),
        ("F", " ", None, "5  PINE CT  "),
        ("G", " ", "27002", "7 ASH"),
        ("H", None, "27002", "7 ASH"),
        ("I", "999", "27003", None),
        ("J", "999", "27003", None),
        (None, "999", None, None),
        ("K", None, None, None),
    ]
    got = {r.ncid: (r.cluster_id, r.size) for r in clusters.shared_contact_clusters(_rows(spark, people)).collect()}
    assert got == union_find(people)
    assert got["F"] == ("A", 6)


def test_forecast_runs_per_county_and_backtests(spark, history):
    pairs = changes.history_pairs(history)
    delta = changes.delta_history(history)
    f = forecast.churn_forecast(delta, pairs)
    counties = delta.filter("county_id IS NOT NULL").select("county_id").distinct().count()
    assert f.count() == counties
    assert f.filter("new_registrations < 0 OR moved_counties < 0").count() == 0
    scores = forecast.backtest(delta, pairs).collect()
    assert {r.measure for r in scores} == set(forecast.MEASURES)


def test_forecast_follows_the_days_and_a_trend(spark):
    # Invented changes: snapshots 7, 14, 7 and 7 days apart. New registrations come at two a day
    # in county 1 and one a day in county 2; moves between counties grow from snapshot to snapshot.
    dates = [datetime.date(2024, 1, d) for d in (1, 8, 22, 29)] + [datetime.date(2024, 2, 5)]
    pairs = spark.createDataFrame(list(zip(dates[1:], dates)), "snapshot_date date, prev_date date")
    rows = []
    for step, (date, before) in enumerate(zip(dates[1:], dates), 1):
        days = (date - before).days
        for county in (1, 2):
            rows += [(county, date, True, False, False)] * (days * (3 - county))
            rows += [(county, date, False, True, False)] * (days * step * county)
    delta = spark.createDataFrame(
        rows, "county_id int, delta_date date, new_registration boolean, moved_counties boolean, moved_precints boolean"
    )
    got = {r.county_id: tuple(r)[1:] for r in forecast.churn_forecast(delta, pairs).collect()}
    assert got == {1: pytest.approx((5, 14, 35, 0)), 2: pytest.approx((5, 7, 70, 0))}
    errors = {r.measure: tuple(r)[1:] for r in forecast.backtest(delta, pairs).collect()}
    assert errors["new_registrations"] == pytest.approx((0, 0))
    assert errors["moved_counties"] == pytest.approx((0, 10.5))


def test_forecast_from_one_snapshot(spark):
    date = datetime.date(2024, 1, 8)
    pairs = spark.createDataFrame([(date, datetime.date(2024, 1, 1))], "snapshot_date date, prev_date date")
    delta = spark.createDataFrame(
        [(1, date, True, False, False)] * 3,
        "county_id int, delta_date date, new_registration boolean, moved_counties boolean, moved_precints boolean",
    )
    assert [tuple(r) for r in forecast.churn_forecast(delta, pairs).collect()] == [(1, 2, pytest.approx(3), 0, 0)]


def test_move_model_learns_who_moves(spark):
    from rollcall.operators import propensity

    # Invented register: of 80 people, those who rent a unit and are young move each time.
    dates = [datetime.date(2024, 1, d) for d in (1, 8, 15, 22)]
    people, moves = [], []
    for n in range(80):
        mover = n % 4 == 0
        address = f"{n} OAK ST APT 2" if mover else f"{n} OAK ST"
        for step, date in enumerate(dates):
            people.append((date, f"K{n:02}", 1 + step * mover, "P1", 2000 if mover else 1950 + n % 30, None, address,
                           "UNA", "F", "W", "01/02/2015", "A"))
            if mover and step:
                moves.append((f"K{n:02}", date, True, False))
    history = spark.createDataFrame(
        people,
        "snapshot_date date, ncid string, county_id int, precinct_abbrv string, birth_year int, full_phone_number string,"
        " res_street_address string, party_cd string, gender_code string, race_code string, registr_dt string, status_cd string",
    )
    delta = spark.createDataFrame(moves, "ncid string, delta_date date, moved_counties boolean, moved_precints boolean")
    assert propensity.evaluate(propensity.training_examples(history, delta)) > 0.95
    chances = {r.ncid: r.move_probability for r in propensity.move_propensity(history, delta).collect()}
    assert len(chances) == 80
    assert min(chances[f"K{n:02}"] for n in range(0, 80, 4)) > max(chances[f"K{n:02}"] for n in range(80) if n % 4)


def test_move_labels_and_scores(spark, history):
    from rollcall.operators import propensity

    delta = changes.delta_history(history)
    examples = propensity.training_examples(history, delta)
    moved = {
        (r.ncid, r.delta_date)
        for r in delta.filter("(moved_counties OR moved_precints) AND ncid IS NOT NULL").collect()
    }
    for r in examples.select("ncid", "next_date", "label").collect():
        assert r.label == (1.0 if (r.ncid, r.next_date) in moved else 0.0)
    auc = propensity.evaluate(examples)
    assert 0.0 <= auc <= 1.0
    scores = propensity.move_propensity(history, delta)
    newest = history.agg(F.max("snapshot_date")).collect()[0][0]
    people = (
        history.filter(F.col("snapshot_date") == F.lit(newest))
        .filter("status_cd = 'A' AND precinct_abbrv IS NOT NULL AND race_code IS NOT NULL AND ncid IS NOT NULL")
        .select("ncid").distinct().count()
    )
    assert scores.count() == people
    assert scores.filter("move_probability < 0 OR move_probability > 1").count() == 0


def test_linkage_tells_persons_apart_as_clerks_do(spark):
    from conftest import data_root
    from rollcall.operators import linkage, reviews
    from rollcall.sources.tables import load_table

    decided = load_table(spark, data_root("sf0.01"), "reviewed_pairs").filter("same_person is not null")
    # Invented registrations for the test.
    people = [
        ("K1", "PENA", "ANA", 1980, "9195550100", "1 OAK ST", "27000"),
        ("K2", "Pena", "Ana", 1980, "9195550100", "1  OAK ST", "27000"),  # K1 again
        ("K3", "PENA", "ANA", 1961, "7045550111", "977 MILL CREEK RD", "28999"),  # a namesake far away
        ("K4", "WHITAKER", "ROBERT", 1951, "9195550100", "1 OAK ST", "27000"),  # lives with K1
        ("K5", "JONES", "CYNTHIA", 1990, None, "12 ELM AVE", "27001"),
        ("K5", "JONES", "CYNTHIA", 1990, None, None, None),  # one key twice is not a link
        (None, "PENA", "ANA", 1980, "9195550100", "1 OAK ST", "27000"),
    ]
    cols = ["ncid", "last_name", "first_name", "birth_year", "full_phone_number",
            "res_street_address", "zip_code"]
    df = spark.createDataFrame(people, ", ".join(
        f"{c} {'bigint' if c == 'birth_year' else 'string'}" for c in cols))
    model = reviews.fit_decisions(decided)
    got = linkage.duplicate_person_linkage(df, model).collect()
    assert [(r.ncid_a, r.ncid_b) for r in got] == [("K1", "K2")] and 0.5 < got[0].score <= 1


def test_linkage_agrees_with_hidden_decisions(spark, history):
    from rollcall.operators import linkage, reviews
    from rollcall.sources.tables import load_table

    reviewed = load_table(spark, data_root("odd"), "reviewed_pairs")
    part = F.pmod(F.xxhash64("pair_id"), F.lit(5))
    decided = reviewed.filter("same_person is not null")
    model = reviews.fit_decisions(decided.filter(part != 0))
    links = linkage.duplicate_person_linkage(linkage.registrations(history, reviewed), model)
    linked = {(r.ncid_a, r.ncid_b) for r in links.collect()}
    assert all(a < b for a, b in linked)
    hits = collections.defaultdict(list)
    for r in decided.filter(part == 0).collect():
        hits[r.same_person].append(tuple(sorted((r.ncid_a, r.ncid_b))) in linked)
    assert sum(hits[True]) >= 0.9 * len(hits[True])
    assert sum(hits[False]) <= 0.1 * len(hits[False])


def _registrations(spark, people):
    cols = ["last_name string", "first_name string", "res_street_address string", "zip_code string",
            "full_phone_number string", "birth_year bigint"]
    return spark.createDataFrame(people, ", ".join(["ncid string", *cols]))


def test_everyone_who_shares_details_is_compared_once(spark, monkeypatch):
    from itertools import combinations

    from rollcall.operators import linkage

    monkeypatch.setattr(linkage, "BLOCK", 3)
    # Invented registrations for the test: a home with one phone for all, and somebody alone.
    people = [(f"K{n}", f"NAME{n}", "ANA", f"{n} OAK ST", "27000", "9195550100", 1930 + n) for n in range(10)]
    people.append(("L1", "JONES", "ANA", "12 ELM AVE", "27001", None, 1990))
    pairs = linkage.candidate_pairs(_registrations(spark, people)).select("ncid_b", "ncid_a").collect()
    assert sorted(map(tuple, pairs)) == list(combinations([p[0] for p in people[:10]], 2))


def test_first_names_cut_to_an_initial_are_compared(spark):
    from rollcall.operators import linkage

    # Invented registrations for the test.
    people = [
        ("K1", "JONES", "CYNTHIA", "12 ELM AVE", "27001", None, 1990),
        ("K2", "JONES", "C", "8 ASH CT", "27001", "7045550111", 1990),
        ("K3", "JONES", "CLAIRE", "9 PINE CT", "27001", None, 1990),
        ("K4", "JONES", "C", "5 BAY RD", "27001", None, 1950),
    ]
    pairs = linkage.candidate_pairs(_registrations(spark, people)).select("ncid_b", "ncid_a").collect()
    assert sorted(map(tuple, pairs)) == [("K1", "K2"), ("K2", "K3")]
