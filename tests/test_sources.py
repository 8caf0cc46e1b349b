"""Typed ingest of delimited exports and the Parquet sink."""

import os
import tempfile

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sightline.sources import EXPORTS, ExportSpec, ingest_export, read_delimited, write_table


def write_file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_pipe_export_edge_cases(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows: a byte-order mark, CRLF line ends, a quoted field holding
    # the separator, the code NA, a short line, an extra field, a bad and an
    # overflowing number, surrounding spaces and no final newline.
    path = write_file(folder, "countries.csv",
                      "﻿code_a|code_b|name\r\n"
                      'AA|AAA|"Land|with pipe"\r\n'
                      "NA|NAM|Namibia\r\n"
                      "SH|SHO\r\n"
                      "EX|EXT|Extra| ignored\r\n"
                      '"QQ"|""| spaced ')
    rows = read_delimited(spark, path, EXPORTS["countries"].schema, "|").collect()
    assert [tuple(r) for r in rows] == [
        ("AA", "AAA", "Land|with pipe"), ("NA", "NAM", "Namibia"), ("SH", "SHO", None),
        ("EX", "EXT", "Extra"), ("QQ", "", " spaced ")]


def test_semicolon_numbers_bind_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up area statistics; the header names do not match the schema.
    path = write_file(folder, "stats.csv",
                      "State_Code;Surface;Population\r\n"
                      "AB;100;2000\r\nCD;x12;\r\nEF;99999999999999999999;5\r\n;7;8")
    rows = read_delimited(spark, path, EXPORTS["area_stats"].schema, ";").collect()
    assert [tuple(r) for r in rows] == [("AB", 100, 2000), ("CD", None, None),
                                        ("EF", None, 5), (None, 7, 8)]


def test_ingest_replaces_earlier_output(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = write_file(folder, "a.csv", "id|name\n1|one\n2|two\n")
    second = write_file(folder, "b.csv", "id|name\n3|three\n")
    out = os.path.join(folder, "taxon_names.parquet")
    assert ingest_export(spark, "taxon_names", first, out).count() == 2
    again = ingest_export(spark, "taxon_names", second, out)
    assert [tuple(r) for r in again.collect()] == [(3, "three")]


def test_ingest_takes_the_callers_declaration(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up counts per family; one name holds a line break, a quote and the separator.
    source = write_file(folder, "families.csv",
                        'x|y\n"Two\nlines, ""quoted"" | piped"|3\n""|x\n|5\n')
    schema = StructType([StructField("family", StringType()), StructField("n_obs", DoubleType())])
    out = os.path.join(folder, "families.parquet")
    rows = ingest_export(spark, ExportSpec("families", schema, "|", multi_line=True), source, out).collect()
    assert [tuple(r) for r in rows] == [('Two\nlines, "quoted" | piped', 3.0), ("", None), (None, 5.0)]


def test_write_table_partitions_and_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(2020, 5, "a"), (2021, 3, "b"), (2020, 1, "c")],
                               "year int, taxon_id long, name string")
    write_table(df, os.path.join(folder, "t"), partition_by=["year"], sort_within=["taxon_id"])
    back = spark.read.parquet(os.path.join(folder, "t"))
    assert sorted((r.year, r.taxon_id, r.name) for r in back.collect()) == [
        (2020, 1, "c"), (2020, 5, "a"), (2021, 3, "b")]
    assert back.where("year = 2021").count() == 1


def test_csv_round_trip_keeps_text_exactly(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, ""), (2, None), (3, "  padded  "), (4, 'quote " and |'),
                                (5, "NA")], "taxon_id long, taxon_name string")
    (df.write.option("header", True).option("sep", "|").option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, "export")))
    back = ingest_export(spark, "taxon_names", os.path.join(folder, "export"),
                         os.path.join(folder, "taxon_names.parquet"))
    assert sorted(back.collect()) == sorted(df.collect())
