"""The taxonomy lookup and the place reports."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from sightline.operators.nearest import nearest_places
from sightline.operators.quantiles import exact_quantiles
from sightline.plans import places, places_sql, taxonomy
from sightline.plans.descriptive import area_taxon_counts
from sightline.plans.prepare import prepared_from
from tests.compare import assert_same_rows, duck

CASES = [
    (taxonomy.build_taxonomy_job, places_sql.TAXONOMY_SQL),
    (places.recover_unmatched_areas_job, places_sql.RECOVERED_SIGHTINGS_SQL),
    (places.locate_unmatched_areas_job, places_sql.LOCATED_SIGHTINGS_SQL),
    (places.misplaced_sightings_job, places_sql.MISPLACED_SIGHTINGS_SQL),
    (places.migration_tracks_job, places_sql.MIGRATION_TRACKS_SQL),
    (places.area_similarity_job, places_sql.AREA_SIMILARITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, data_dir), duck(data_dir), sql) > 0


@pytest.mark.parametrize("width", [0.05, 7.0, 1000.0])
def test_quantiles_are_exact_for_any_bin_width(spark, width):
    groups = {"one": [3.5], "two": [-1.0, 4.0], "many": [(i * 37 % 101) / 4 - 9 for i in range(57)],
              "same": [2.25] * 40, None: [0.0, -0.0, 1.0, 1.0, 8.5]}
    df = spark.createDataFrame([(k, v, -v) for k, vs in groups.items() for v in vs], "k string, v double, w double").repartition(5)
    got = {r.k: r for r in exact_quantiles(df, ["k"], {"q": ("v", 0.25), "m": ("v", 0.5), "w": ("w", 0.9)}, width).collect()}
    assert set(got) == set(groups)

    def plain(values, p):
        values = sorted(values)
        at = min(max(len(values) * p + 0.5, 1), len(values)) - 1
        low = int(at)
        return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    for k, values in groups.items():
        assert got[k].q == pytest.approx(plain(values, 0.25), abs=1e-12)
        assert got[k].m == statistics.median(values)
        assert got[k].w == pytest.approx(plain([-v for v in values], 0.9), abs=1e-12)


def test_taxonomy_settles_ties_and_missing_values(spark):
    columns = taxonomy.TAXONOMY_COLUMNS
    version = lambda taxon, **values: (taxon, *[values.get(c) for c in columns])
    rows = [version(1, genus="A"), version(1, genus="B"), version(1), version(1), version(1),
            version(2), version(3, scientific_name="x"), version(3, scientific_name="x", genus=""), version(None, genus="A")]
    raw = spark.createDataFrame(rows, "taxon_id long, " + ", ".join(f"{c} string" for c in columns))
    got = {r.taxon_id: (r.scientific_name, r.genus, r.n_rows, r.n_versions) for r in taxonomy.build_taxonomy(raw).collect()}
    assert got == {1: (None, "A", 5, 2), 2: (None, None, 1, 0), 3: ("x", "", 2, 2)}


def test_area_spellings_leave_out_exact_unknown_and_ambiguous_names(spark):
    areas = spark.createDataFrame([("Émeline", "EM"), ("North", "NO"), (" north", "N2"), ("Sud", "SU")], "area_name string, area_code string")
    texts = ["Émeline", "\tÉMELINE ", "Emeline", "NORTH", "sud", "sud", "Sud", "", None]
    found = places.area_spellings(spark.createDataFrame([(t,) for t in texts], "area string"), areas)
    assert {tuple(r) for r in found.collect()} == {("\tÉMELINE ", "Émeline"), ("sud", "Sud")}


def test_areas_without_a_shared_taxon_are_compared(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 3), ("c", 1), ("c", 2), ("c", 2), ("c", 4)]
    prepared = (spark.createDataFrame(rows, "area string, taxon_id long")
                .withColumns({"year": F.lit(2020), "event_date": F.to_date(F.lit("2020-05-01"))}))
    got = {(r.area_a, r.area_b): (r.n_shared, r.n_either, r.share_similarity) for r in places.area_similarity(prepared).collect()}
    assert got == {("a", "b"): (0, 3, 0.0), ("a", "c"): (2, 3, pytest.approx(0.25 + 1 / 3)), ("b", "c"): (0, 4, 0.0)}


def test_track_counts_add_up_to_the_taxon_totals(spark, data_root):
    prepared = prepared_from(spark, f"{data_root}/sf0.01")
    total = lambda df: {r[0]: r[1] for r in df.groupBy("taxon_id").agg(F.sum("n_obs")).collect()}
    assert total(places.migration_tracks(prepared)) == total(area_taxon_counts(prepared))


def test_nearest_place_is_found_at_any_distance(spark):
    pick = random.Random(5)
    anywhere = lambda n: [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(n)]
    crowd = [(48 + pick.gauss(0, 0.01), 11 + pick.gauss(0, 0.01)) for _ in range(300)]
    spots = anywhere(40) + crowd + [(89.9, 10.0), (10.0, 179.99), (-90.0, 0.0)]
    points = anywhere(60) + crowd[:5] + [(48.0, 11.0), (90.0, -170.0), (10.0, -179.99), (0.0, 0.0), (91.0, 0.0), (0.0, 181.0), (None, 1.0)]
    places = spark.createDataFrame([(*p, i) for i, p in enumerate(spots)] + [(95.0, 0.0, -1)], "lat double, lon double, place long")
    got = {(r.lat, r.lon): r for r in nearest_places(spark.createDataFrame(points * 2, "lat double, lon double"), places, ["place"]).collect()}

    def km(a, b):
        (p, q), (r, s) = [[math.radians(v) for v in point] for point in (a, b)]
        return 12742 * math.asin(min(1, math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))

    assert set(got) == set(points[:-3])
    for point, row in got.items():
        assert row.place == min(range(len(spots)), key=lambda i: km(point, spots[i]))
        assert math.isclose(row.distance_km, km(point, spots[row.place]), rel_tol=1e-9, abs_tol=1e-9)
    assert nearest_places(places, places.where("false"), ["place"]).count() == 0


def test_equally_near_places_on_a_grid_give_the_smallest_label(spark, tmp_path):
    grid = [(lat / 4, lon / 4) for lat in range(160, 184) for lon in range(-12, 12)]
    labels = random.Random(3).sample(range(len(grid)), len(grid))
    path = str(tmp_path / "grid")
    spark.createDataFrame([(*p, i) for p, i in zip(grid, labels)], "lat double, lon double, place long").write.parquet(path)
    spots = spark.read.parquet(path)
    points = [(lat, lon + 0.125) for lat, lon in grid[::5]] + [(0.0, -0.125), (60.0, 100.0), (None, None)]
    found = nearest_places(spark.createDataFrame(points, "lat double, lon double"), spots, ["place"])
    assert not set(found.inputFiles()) & set(spots.inputFiles()), "far places are left behind before the smallest boxes"

    def space(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)

    def nearest(point):
        far = {i: 12742 * math.asin(math.dist(space(*point), space(*p)) / 2) for p, i in zip(grid, labels)}
        return min(i for i, km in far.items() if km < min(far.values()) + 1e-8)

    assert {(r.lat, r.lon): r.place for r in found.collect()} == {p: nearest(p) for p in points[:-1]}


def test_unmatched_sightings_are_screened_once(spark, tmp_path):
    rows = [(1, "2020-05-01", 1, 48.0, 11.0, "North"), (2, "2020-05-01", 1, 48.0, 11.0, "north "), (3, "2020-05-01", 1, 48.0, 11.0, "Nowhere"),
            (3, "2020-05-01", 1, 48.0, 11.0, "Nowhere"), (4, "2020-05-01", 1, 0.0, 0.0, None), (5, "2020-05-01", None, 48.0, 11.0, None),
            (6, "no date", 1, 48.0, 11.0, ""), (7, "2020-05-01", 1, 48.0, 11.0, "")]
    path = str(tmp_path / "sightings")
    spark.createDataFrame(rows, "obs_id long, event_text string, taxon_id long, lat double, lon double, area string").write.parquet(path)
    raw = spark.read.parquet(path)
    unmatched = places.unmatched_sightings(raw, spark.createDataFrame([("North", "NO")], "area_name string, area_code string"))
    assert not set(unmatched.inputFiles()) & set(raw.inputFiles())
    assert sorted((r.obs_id, r.area_text) for r in unmatched.collect()) == [(3, "Nowhere"), (3, "Nowhere"), (4, None), (7, "")]
