"""Command line: ``python -m sightline <command> ...``.

Commands
--------
ingest      load the six delimited exports of a folder into typed tables
prepare     write prepared sightings (partitioned by year), quarantine, audits
descriptive write every descriptive report from a prepared table
forecast    write the trend and seasonal forecast tables from a prepared table
world       prepare world counts and write the world reports
all         all of prepare, descriptive, forecast and world in one run
stream-prepare  clean sighting files as they arrive (prepared + quarantine)
stream-counts   keep taxon-month and area-day counts current as files arrive

The session comes from ``spark-submit`` (or a local one); the shared folder
for checkpoints is read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from sightline.plans import runs
from sightline.plans.params import FOCUS_TAXON
from sightline.session import build_session
from sightline.sources import EXPORTS, ingest_all_exports
from sightline.sources.tables import read_table
from sightline.streaming import counts, preparation


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one command."""
    parser = argparse.ArgumentParser(prog="sightline")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="delimited exports -> typed Parquet tables")
    ing.add_argument("--exports", required=True, help="folder holding <name>.csv exports")
    ing.add_argument("--out", required=True)
    prep = sub.add_parser("prepare", help="raw tables -> prepared sightings and audits")
    prep.add_argument("--data", required=True, help="folder of <table>.parquet")
    prep.add_argument("--out", required=True)
    for name in ("descriptive", "forecast"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--prepared", required=True, help="prepared sightings table")
        cmd.add_argument("--out", required=True)
        if name == "descriptive":
            cmd.add_argument("--area-stats", required=True, help="area_stats table")
        else:
            cmd.add_argument("--taxon", type=int, default=FOCUS_TAXON)
    every = sub.add_parser("all", help="prepare once and write every report table")
    every.add_argument("--data", required=True, help="folder of <table>.parquet")
    every.add_argument("--out", required=True)
    every.add_argument("--taxon", type=int, default=FOCUS_TAXON)
    wld = sub.add_parser("world", help="world counts -> world reports")
    wld.add_argument("--data", required=True)
    wld.add_argument("--out", required=True)
    for name in ("stream-prepare", "stream-counts"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--landing", required=True, help="folder new sighting Parquet files land in")
        cmd.add_argument("--lookups", required=True, help="folder of taxon_names and areas tables")
        cmd.add_argument("--out", required=True, help="output and checkpoint folder")
        cmd.add_argument("--files-per-batch", type=int, default=None)
        cmd.add_argument("--until-caught-up", action="store_true",
                         help="process what has landed, then stop")
    args = parser.parse_args(argv)

    spark = build_session("sightline-" + args.command)
    if args.command.startswith("stream-"):
        run_stream(spark, args)
        return
    if args.command == "ingest":
        sources = {name: f"{args.exports.rstrip('/')}/{name}.csv" for name in EXPORTS}
        ingest_all_exports(spark, sources, args.out)
        listing = None
    elif args.command == "prepare":
        listing = runs.run_preparation(spark, read_table(spark, args.data, "sightings"),
                                       read_table(spark, args.data, "taxon_names"),
                                       read_table(spark, args.data, "areas"), args.out)
    elif args.command == "all":
        listing = runs.run_all_reports(spark, args.data, args.out, args.taxon)
    elif args.command == "descriptive":
        listing = runs.run_descriptive_reports(spark, runs.read_prepared(spark, args.prepared),
                                               spark.read.parquet(args.area_stats), args.out)
    elif args.command == "forecast":
        listing = runs.run_forecast_reports(spark, runs.read_prepared(spark, args.prepared),
                                            args.out, args.taxon)
    else:
        listing = runs.run_world_reports(spark, read_table(spark, args.data, "monthly_counts"),
                                         read_table(spark, args.data, "countries"), args.out)
    if listing is not None:
        listing.show(200, truncate=False)


def run_stream(spark, args) -> None:
    """Start a stream and wait for it (until caught up, or until stopped)."""
    stream = preparation.read_sighting_stream(spark, args.landing, args.files_per_batch)
    names = read_table(spark, args.lookups, "taxon_names")
    areas = read_table(spark, args.lookups, "areas")
    out = args.out.rstrip("/")
    once = args.until_caught_up
    if args.command == "stream-prepare":
        queries = [preparation.start_preparation_stream(
            stream, names, areas, f"{out}/prepared", f"{out}/quarantine", f"{out}/checkpoint",
            available_now=once)]
    else:
        queries = [counts.start_taxon_month_counts(stream, names, areas, f"{out}/taxon_month",
                                                   f"{out}/taxon_month_checkpoint", once),
                   counts.start_area_day_counts(stream, names, areas, f"{out}/area_day",
                                                f"{out}/area_day_checkpoint", once)]
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
