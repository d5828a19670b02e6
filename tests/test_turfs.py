"""The laws of walking turfs on whole registers."""

from __future__ import annotations

import collections

import pytest

from conftest import data_root
from rollcall import jobs


@pytest.mark.parametrize("table_set, most", [("sf0.001", 20), ("odd", 20), ("odd", 3)])
def test_turfs_are_full_and_keep_streets_together(spark, table_set, most):
    root = data_root(table_set)
    found = jobs.canvass_turfs(spark, root, most).collect()
    current = jobs.current_view(spark, root)
    address = ["county_id", "precinct_abbrv", "street_name", "res_street_address"]
    want = collections.Counter(map(tuple, current.select(address).collect()))
    assert {tuple(r[c] for c in address): r.voters for r in found} == want and len(found) == len(want)

    precincts, streets = collections.defaultdict(lambda: collections.defaultdict(list)), collections.defaultdict(list)
    for r in found:
        precincts[r.county_id, r.precinct_abbrv][r.turf].append(r.voters)
        streets[r.county_id, r.precinct_abbrv, r.street_name].append(r)
    for turfs in precincts.values():
        assert sorted(turfs) == list(range(1, len(turfs) + 1))
        assert all(sum(v) <= most or len(v) == 1 for v in turfs.values())
        assert sum(sorted(map(sum, turfs.values()))[:2]) > most or len(turfs) == 1
    for rows in streets.values():
        assert sum(r.voters for r in rows) > most or len({r.turf for r in rows}) == 1
