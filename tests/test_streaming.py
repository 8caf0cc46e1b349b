"""Streams and incremental appends survive a stop and restart exactly."""

import tempfile

import pytest
from pyspark.sql import functions as F

from sightline.operators.aggregate import count_by
from sightline.plans import incremental
from sightline.plans.prepare import prepare_sightings, rejected_sightings
from sightline.sources.tables import read_table
from sightline.streaming import counts, first_records, preparation


@pytest.fixture(scope="module")
def tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    return (read_table(spark, data_dir, "sightings"), read_table(spark, data_dir, "taxon_names"),
            read_table(spark, data_dir, "areas"))


def slices(df, n):
    """``n`` contiguous slices of ``df`` in row order."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    cuts = ordered.approxQuantile("_pos", [i / n for i in range(1, n)], 0.001)
    bounds = [None, *cuts, None]
    out = []
    for i in range(n):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond &= F.col("_pos") >= bounds[i]
        if bounds[i + 1] is not None:
            cond &= F.col("_pos") < bounds[i + 1]
        out.append(ordered.where(cond).drop("_pos"))
    return out


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_preparation_stream_restart(spark, tables):
    raw, names, areas = tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = slices(raw, 3)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{work}/landing/arrival-{i}")
    args = (names, areas, f"{work}/prepared", f"{work}/quarantine", f"{work}/checkpoint")
    stream = preparation.read_sighting_stream(spark, f"{work}/landing/*", files_per_batch=1)
    preparation.start_preparation_stream(stream, *args).awaitTermination()
    parts[2].write.parquet(f"{work}/landing/arrival-2")
    stream = preparation.read_sighting_stream(spark, f"{work}/landing/*", files_per_batch=1)
    preparation.start_preparation_stream(stream, *args).awaitTermination()
    got = preparation.read_prepared_stream_output(spark, f"{work}/prepared")
    assert same_rows(got, prepare_sightings(raw, names, areas))
    quarantine = preparation.read_quarantine_output(spark, f"{work}/quarantine")
    assert same_rows(quarantine, rejected_sightings(raw, areas))


def test_count_streams_keep_late_rows_across_restart(spark, tables):
    raw, names, areas = tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = slices(raw, 3)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{work}/landing/arrival-{i}")
    for _ in range(2):
        stream = preparation.read_sighting_stream(spark, f"{work}/landing/*", files_per_batch=1)
        counts.start_taxon_month_counts(stream, names, areas, f"{work}/tm",
                                        f"{work}/tm-checkpoint").awaitTermination()
        stream = preparation.read_sighting_stream(spark, f"{work}/landing/*", files_per_batch=1)
        counts.start_area_day_counts(stream, names, areas, f"{work}/ad",
                                     f"{work}/ad-checkpoint").awaitTermination()
        parts[2].write.mode("ignore").parquet(f"{work}/landing/arrival-2")
    prepared = prepare_sightings(raw, names, areas)
    want_tm = count_by(prepared, ["taxon_id", "month_start"])
    assert same_rows(counts.current_taxon_month_counts(spark, f"{work}/tm"), want_tm)
    want_ad = prepared.groupBy("area_code", "event_date").agg(
        F.count(F.lit(1)).alias("n_obs"), F.count_distinct("taxon_id").alias("n_taxa"))
    assert same_rows(counts.current_area_day_counts(spark, f"{work}/ad"), want_ad)


def test_compacted_counts_equal_the_full_log(spark, tables):
    raw, names, areas = tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = slices(raw, 4)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{work}/landing/arrival-{i}")

    def run():
        stream = preparation.read_sighting_stream(spark, f"{work}/landing/*", files_per_batch=1)
        counts.start_taxon_month_counts(stream, names, areas, f"{work}/tm",
                                        f"{work}/tm-checkpoint").awaitTermination()

    run()
    counts.compact_taxon_month_counts(spark, f"{work}/tm", f"{work}/tm-snapshot")
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(f"{work}/landing/arrival-{i}")
    run()
    want = count_by(prepare_sightings(raw, names, areas), ["taxon_id", "month_start"])
    full = counts.current_taxon_month_counts(spark, f"{work}/tm")
    compacted = counts.current_taxon_month_counts(spark, f"{work}/tm", f"{work}/tm-snapshot")
    assert same_rows(full, want) and same_rows(compacted, want)


def test_incremental_append_skips_done_batches(spark, tables):
    raw, names, areas = tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = slices(raw, 4)
    table, ledger = f"{work}/prepared", f"{work}/ledger"
    assert incremental.append_batch(spark, parts[0], 0, names, areas, table, ledger)
    assert incremental.append_batch(spark, parts[1], 1, names, areas, table, ledger)
    # a restart replays batch 1 and goes on
    assert not incremental.append_batch(spark, parts[1], 1, names, areas, table, ledger)
    for i in (2, 3):
        assert incremental.append_batch(spark, parts[i], i, names, areas, table, ledger)
    got = incremental.read_incremental_table(spark, table)
    assert same_rows(got, prepare_sightings(raw, names, areas))


def test_snapshot_of_an_empty_log_hides_no_batch(spark, tmp_path):
    from sightline.streaming.sinks import BATCH_COLUMN, compact_updates, latest_per_key

    root, snapshot = str(tmp_path / "log"), str(tmp_path / "snapshot")
    batch = lambda rows, n: spark.createDataFrame(rows, "k int, v int").repartition(1).write.parquet(f"{root}/{BATCH_COLUMN}={n}")
    batch([], 0)
    compact_updates(spark, root, ["k"], ["v"], snapshot)
    batch([(1, 5)], 1)
    assert [tuple(r) for r in latest_per_key(spark, root, ["k"], ["v"], snapshot).collect()] == [(1, 5)]


def test_first_records_are_emitted_when_they_change(spark, tmp_path):
    areas = spark.createDataFrame([("North", "NO")], "area_name string, area_code string")
    names = spark.createDataFrame([], "taxon_id long, taxon_name string")
    text = ["scientific_name", "taxon_rank", "kingdom", "phylum", "taxon_class", "taxon_order", "family", "genus", "country_code"]
    work, updates = str(tmp_path), str(tmp_path / "updates")

    def arrive(n, *rows):
        raw = spark.createDataFrame([(i, day, taxon, "North", 1.0, 1.0) for i, day, taxon in rows],
                                    "obs_id long, event_text string, taxon_id long, area string, lat double, lon double")
        raw.withColumns({c: F.lit(None).cast("string") for c in text}).write.parquet(f"{work}/landing/arrival-{n}")
        stream = preparation.read_sighting_stream(spark, f"{work}/landing/*", files_per_batch=100)
        first_records.start_first_records(stream, names, areas, updates, f"{work}/checkpoint").awaitTermination()
        return {r.taxon_id: (str(r.first_date), r.first_obs_id) for r in first_records.current_first_records(spark, updates).collect()}

    emitted = lambda: spark.read.parquet(updates).count()
    assert arrive(0, (9, "2020-05-02", 1), (8, "2020-05-02", 1), (7, "2020-06-01", 1)) == {1: ("2020-05-02", 8)}
    assert emitted() == 1
    # Each arrival restarts the stream.  A repeated and a later row change nothing.
    assert arrive(1, (8, "2020-05-02", 1), (3, "2021-01-01", 1), (4, "2019-03-03", 2)) == {1: ("2020-05-02", 8), 2: ("2019-03-03", 4)}
    assert emitted() == 2
    assert arrive(2, (20, "2018-01-01", 1), (2, "2019-03-03", 2)) == {1: ("2018-01-01", 20), 2: ("2019-03-03", 2)}
    assert emitted() == 4


def backlog(spark, tables, landing):
    """A backlog of twelve files, read in at most three batches."""
    tables[0].repartition(12).write.parquet(f"{landing}/arrival-0")
    return preparation.read_sighting_stream(spark, f"{landing}/*", backlog_batches=3)


def batches(updates):
    return len(list(updates.glob("batch_id=*")))


def test_first_records_take_a_backlog_in_few_batches(spark, tables, tmp_path):
    raw, names, areas = tables
    stream = backlog(spark, tables, tmp_path / "landing")
    first_records.start_first_records(stream, names, areas, f"{tmp_path}/updates", f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path / "updates") == 3
    firsts = prepare_sightings(raw, names, areas).groupBy("taxon_id", "area").agg(
        F.min(F.struct("event_date", "obs_id")).alias("first")).select("taxon_id", "area", "first.*")
    assert same_rows(first_records.current_first_records(spark, f"{tmp_path}/updates"), firsts)


def test_preparation_takes_a_backlog_in_few_batches(spark, tables, tmp_path):
    raw, names, areas = tables
    stream = backlog(spark, tables, tmp_path / "landing")
    # An area listed without a code keeps its sightings, as in the prepared table (a row made up for the test).
    areas = areas.withColumn("area_code", F.when(F.col("area_name") != areas.first().area_name, F.col("area_code")))
    preparation.start_preparation_stream(stream, names, areas, f"{tmp_path}/prepared", f"{tmp_path}/quarantine",
                                         f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path / "prepared") == batches(tmp_path / "quarantine") == 3
    assert same_rows(preparation.read_prepared_stream_output(spark, f"{tmp_path}/prepared"), prepare_sightings(raw, names, areas))


def test_area_day_counts_take_a_backlog_in_few_batches(spark, tables, tmp_path):
    raw, names, areas = tables
    stream = backlog(spark, tables, tmp_path / "landing")
    counts.start_area_day_counts(stream, names, areas, f"{tmp_path}/updates", f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path / "updates") == 3
    want = prepare_sightings(raw, names, areas).groupBy("area_code", "event_date").agg(
        F.count(F.lit(1)).alias("n_obs"), F.count_distinct("taxon_id").alias("n_taxa"))
    assert same_rows(counts.current_area_day_counts(spark, f"{tmp_path}/updates"), want)


def test_taxon_month_counts_take_a_backlog_in_few_batches(spark, tables, tmp_path):
    stream = backlog(spark, tables, tmp_path / "landing")
    counts.start_taxon_month_counts(stream, *tables[1:], f"{tmp_path}/updates", f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path / "updates") == 3
    want = count_by(prepare_sightings(*tables), ["taxon_id", "month_start"])
    assert same_rows(counts.current_taxon_month_counts(spark, f"{tmp_path}/updates"), want)


def test_area_day_state_has_one_entry_per_area_and_day(spark, tables, tmp_path):
    raw, names, areas = tables
    updates, snapshot = f"{tmp_path}/updates", f"{tmp_path}/snapshot"
    query = counts.start_area_day_counts(backlog(spark, tables, tmp_path / "landing"), names, areas, updates, f"{tmp_path}/checkpoint")
    query.awaitTermination()
    want = prepare_sightings(raw, names, areas).groupBy("area_code", "event_date").agg(
        F.count(F.lit(1)).alias("n_obs"), F.count_distinct("taxon_id").alias("n_taxa"))
    assert want.where("n_taxa > 1").count() > 0
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == want.count()
    counts.compact_area_day_counts(spark, updates, snapshot)
    assert same_rows(counts.current_area_day_counts(spark, updates, snapshot), want)
