"""Typed scans of delimited exports and the Parquet sink.

The exports are CSV-like files with a header line.  Schemas are declared, not
inferred, and columns bind by position: the header text (with or without a
byte-order mark) is never used for names.  In permissive mode a field that
does not read as the declared number type, or is empty, becomes NULL; short
lines are padded with NULLs and extra fields are dropped.  Text is kept
exactly, white space included; a quoted empty field is an empty string.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.sources.schemas import EXPORTS, ExportSpec

# No text value stands for NULL: only an absent (unquoted, empty) field is
# NULL, while a quoted empty field stays an empty string.  The NUL character
# never occurs in the exports' text, so it serves as the "no such text"
# marker the CSV reader needs.
NO_NULL_TEXT = "\u0000"


def read_delimited(spark: SparkSession, path: str, schema: StructType,
                   sep: str, multi_line: bool = False) -> DataFrame:
    """Scan a delimited export under a declared schema.

    Plain (single-line) records keep the scan splittable, so a large export
    is read by many tasks in parallel.  ``multi_line`` keeps line breaks in
    quoted text, at the price of one task per file.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("sep", sep)
            .option("multiLine", multi_line)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("nullValue", NO_NULL_TEXT)
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = (),
                sort_within: Iterable[str] = (), rebalance: bool = False) -> None:
    """Write ``df`` as Parquet, replacing any earlier output at ``path``.

    Overwrite makes a rerun after a failure produce the same table rather
    than a doubled one.  ``sort_within`` sorts each task's rows before the
    write so row-group statistics can skip data on later filters.  With
    ``rebalance`` the rows are first regrouped by the partition columns with
    Spark's rebalance hint: adaptive execution splits a partition value
    holding many rows and merges small ones, so each folder gets a few
    evenly sized files instead of one small file per input task.
    """
    partition_by, sort_within = list(partition_by), list(sort_within)
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    if partition_by or sort_within:
        df = df.sortWithinPartitions(*partition_by, *sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_export(spark: SparkSession, export: str | ExportSpec, source_path: str,
                  out_path: str) -> DataFrame:
    """Convert one export to a typed Parquet table; return the table.

    ``export`` is the name of an entry of ``EXPORTS`` or the caller's own
    declaration of columns, types and separator.
    """
    spec = EXPORTS[export] if isinstance(export, str) else export
    write_table(read_delimited(spark, source_path, spec.schema, spec.sep, spec.multi_line), out_path)
    return spark.read.parquet(out_path)


def ingest_all_exports(spark: SparkSession, sources: Mapping[str, str],
                       out_dir: str) -> dict[str, DataFrame]:
    """Load every export named in ``sources`` into ``out_dir/<name>.parquet``."""
    return {name: ingest_export(spark, name, path,
                                f"{out_dir.rstrip('/')}/{name}.parquet")
            for name, path in sources.items()}
