"""Encounters against a comparison of all reports of a taxon and day."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from sightline.plans import encounters

DAY = dt.date(2021, 5, 2)


def km(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in place] for place in (a, b)]
    return 12742 * math.asin(min(1, math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def plain(rows):
    """Rows with encounter id and size, by flooding from each report to all near ones."""
    days = defaultdict(lambda: defaultdict(set))
    for obs, taxon, day, _, lat, lon in rows:
        days[taxon, day][obs].add((lat, lon))
    valid = lambda p: abs(p[0]) <= 90 and abs(p[1]) <= 180
    found = {}
    for key, reports in days.items():
        left = set(reports)
        while left:
            group, edge = set(), {min(left)}
            while edge:
                group |= edge
                left -= edge
                edge = {o for o in left if any(valid(p) and valid(q) and abs(p[0] - q[0]) < 0.01 and km(p, q) <= 1
                                               for e in edge for p in reports[e] for q in reports[o])}
            found.update({(*key, o): (min(group), len(group)) for o in group})
    return Counter((*r, *found[r[1], r[2], r[0]]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encounters_equal_a_plain_comparison(spark, data_root, folder):
    got = [tuple(r) for r in encounters.mark_double_reports_job(spark, f"{data_root}/{folder}").collect()]
    assert got and Counter(got) == plain([r[:6] for r in got])


def test_chains_crowds_poles_and_places_off_the_globe(spark):
    pick = random.Random(2)
    places = [(50.0, 8.0 + i * 0.012) for i in range(40)]
    places += [(pick.uniform(20, 20.06), pick.uniform(30, 30.06)) for _ in range(150)]
    places += [(10.0, 179.999), (10.0, -179.999), (90.0, 5.0), (89.999, -120.0), (95.0, 0.0), (95.0, 0.0), (0.0, 0.0)]
    ids = list(range(len(places)))
    pick.shuffle(ids)
    rows = [(i, 7, DAY, "a", *p) for i, p in zip(ids, places)]
    rows += [rows[3], (rows[0][0], 7, DAY, "b", -30.0, 0.0), (900, 7, DAY, "b", -30.001, 0.0), (901, 8, DAY, "b", 50.0, 8.0)]
    schema = "obs_id long, taxon_id long, event_date date, area string, lat double, lon double"
    got = encounters.mark_double_reports(spark.createDataFrame(rows, schema).repartition(4)).collect()
    assert Counter(map(tuple, got)) == plain(rows)
    assert encounters.mark_double_reports(spark.createDataFrame([], schema)).count() == 0
