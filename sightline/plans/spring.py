"""Spring migration: when each taxon arrives in each area, year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.aggregate import count_by
from sightline.operators.trends import linear_trend
from sightline.plans.descriptive import complete_years
from sightline.plans.prepare import prepared_from
from sightline.session import scratch_folder
from sightline.sources.delimited import write_table
from sightline.sources.tables import read_table, table_path

LAST_SPRING_MONTH = 6


def arrival_days(prepared: DataFrame) -> DataFrame:
    """Per taxon, area and year: sightings from January to June, and the day
    of the year by which a tenth of them had occurred.

    Sightings are counted per day first, so a window never holds more than
    half a year of days, however many sightings a taxon has.
    """
    cell = ["taxon_id", "area", "year"]
    spring = complete_years(prepared).where(F.col("month") <= LAST_SPRING_MONTH)
    days = count_by(spring.withColumn("day", F.dayofyear("event_date")), [*cell, "day"])
    season = Window.partitionBy(*cell)
    so_far = F.sum("n_obs").over(season.orderBy("day"))
    return (days.withColumns({"_so_far": so_far, "_all": F.sum("n_obs").over(season)})
            .groupBy(*cell).agg(F.sum("n_obs").alias("n_obs"),
                                F.min(F.when(10 * F.col("_so_far") >= F.col("_all"), F.col("day"))).alias("arrival_day")))


def spring_arrivals(arrivals: DataFrame) -> DataFrame:
    """Mean arrival day per taxon and area, and by how many days a year it moves."""
    fits = linear_trend(arrivals, "year", "arrival_day", by=["taxon_id", "area"],
                        also={"n_obs": F.sum("n_obs"), "mean_arrival": F.avg("arrival_day")})
    return fits.select("taxon_id", "area", "n_obs", "n_years", "mean_arrival", F.col("slope").alias("days_per_year"))


def spring_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the arrival days as the table ``arrival_days`` and return their summary."""
    out_dir = scratch_folder(spark, "arrival-days")
    write_table(arrival_days(prepared_from(spark, data_dir)), table_path(out_dir, "arrival_days"))
    return spring_arrivals(read_table(spark, out_dir, "arrival_days"))
