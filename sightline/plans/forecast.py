"""Linear trends and the month-by-month seasonal forecast.

The annual trend fits yearly counts on the year over complete years.  The
seasonal forecast fits, separately for each month of the year, that month's
count on the year (history through the month before the first projected
month), then projects each of the next twelve months from its own month's
fit.  The ``all_taxa`` builders run every taxon's fits as one grouped
aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.dates import as_date, period_label
from sightline.functions.stats import line_value
from sightline.operators.aggregate import count_by
from sightline.operators.trends import (FIT_COLUMNS, linear_trend, seasonal_forecast,
                                        seasonal_timeline)
from sightline.plans.descriptive import complete_years, of_taxon, taxon_by_year
from sightline.plans.params import (ANNUAL_LINE_END, ANNUAL_TARGET_YEAR,
                                    COMPLETE_END, FOCUS_TAXON, FORECAST_HORIZON,
                                    FORECAST_START, MONTHLY_LINE_YEARS)
from sightline.plans.prepare import prepared_from
from sightline.session import scratch_folder
from sightline.sources.delimited import write_table
from sightline.sources.tables import read_table, table_path


def _before(prepared: DataFrame, cutoff: str | dt.date) -> DataFrame:
    cutoff = as_date(cutoff)
    return prepared.where((F.col("year") <= cutoff.year)
                          & (F.col("month_start") < F.lit(cutoff)))


def _with_prediction(fits: DataFrame, year: int, name: str) -> DataFrame:
    return fits.withColumn(name, line_value(F.lit(float(year))))


# ------------------------------------------------------------ focus taxon

def taxon_annual_fit(prepared: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """One taxon's yearly counts fitted on the year, with the fit's moments."""
    return linear_trend(taxon_by_year(prepared, taxon), "year", "n_obs", keep_moments=True)


def taxon_annual_trend(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                       target_year: int = ANNUAL_TARGET_YEAR) -> DataFrame:
    """One taxon's yearly trend, its significance and the projected next-year value."""
    fit = _with_prediction(taxon_annual_fit(prepared, taxon), target_year,
                           f"predicted_{target_year}")
    return fit.select("n_years", *FIT_COLUMNS, f"predicted_{target_year}")


def taxon_monthly_history(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                          cutoff: str | dt.date = FORECAST_START) -> DataFrame:
    """One taxon's monthly counts before the first projected month."""
    counts = count_by(of_taxon(_before(prepared, cutoff), taxon), ["month_start"])
    return counts.select("month_start", F.year("month_start").alias("year"),
                         F.month("month_start").alias("month"), "n_obs")


def taxon_monthly_fits(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                       cutoff: str | dt.date = FORECAST_START) -> DataFrame:
    """Twelve fits of one taxon's count on the year, one per month of the year."""
    history = taxon_monthly_history(prepared, taxon, cutoff)
    return linear_trend(history, "year", "n_obs", by=["month"], keep_moments=True)


def taxon_monthly_trends(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                         cutoff: str | dt.date = FORECAST_START) -> DataFrame:
    """The twelve monthly fits of one taxon, without their moments."""
    return taxon_monthly_fits(prepared, taxon, cutoff).select("month", "n_years", *FIT_COLUMNS)


def taxon_monthly_forecast(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                           cutoff: str | dt.date = FORECAST_START,
                           horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Each month after the history projected from its own month's fit."""
    fits = taxon_monthly_fits(prepared, taxon, cutoff)
    return seasonal_forecast(fits, cutoff, horizon)


def taxon_timeline(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                   cutoff: str | dt.date = FORECAST_START,
                   horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Observed months followed by projected months, one labelled series."""
    months = seasonal_timeline(taxon_monthly_history(prepared, taxon, cutoff), cutoff, horizon)
    return months.select(period_label(F.col("month_start")).alias("month_label"), "observed", "projected")


def taxon_trend_lines(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                      cutoff: str | dt.date = FORECAST_START,
                      annual_end: int = ANNUAL_LINE_END,
                      monthly_years: tuple[int, int] = MONTHLY_LINE_YEARS) -> DataFrame:
    """End points of the fitted lines for charts.

    The annual line runs from the first year with sightings to
    ``annual_end`` (``month`` NULL); each monthly line spans
    ``monthly_years``.
    """
    counts = count_by(of_taxon(prepared, taxon), ["year", "month_start"])
    # Every month counts for its own line and, in complete years, for the annual one.
    series = F.explode(F.array(F.lit(None).cast("int"), F.month("month_start")))
    points = counts.withColumn("month", series).where(
        F.when(F.col("month").isNull(), F.col("year") < COMPLETE_END.year)
        .otherwise(F.col("month_start") < F.lit(as_date(cutoff))))
    yearly = points.groupBy("month", "year").agg(F.sum("n_obs").alias("n_obs"))
    fits = linear_trend(yearly, "year", "n_obs", by=["month"], keep_moments=True, also={"_first": F.min("year")})
    ends = F.when(F.col("month").isNull(), F.array(F.col("_first"), F.lit(annual_end))).otherwise(
        F.array(*[F.lit(y) for y in monthly_years]))
    return fits.withColumn("x_year", F.explode(ends)).select(
        "month", F.col("x_year").cast("int").alias("x_year"), line_value(F.col("x_year").cast("double")).alias("y"))


# ------------------------------------------------------------ every taxon

def all_taxa_annual_trends(prepared: DataFrame,
                           target_year: int = ANNUAL_TARGET_YEAR) -> DataFrame:
    """Yearly trend, significance and projection of every taxon in one job."""
    yearly = count_by(complete_years(prepared), ["taxon_id", "year"])
    fits = linear_trend(yearly, "year", "n_obs", by=["taxon_id"], keep_moments=True)
    return (_with_prediction(fits, target_year, f"predicted_{target_year}")
            .select("taxon_id", "n_years", *FIT_COLUMNS, f"predicted_{target_year}"))


def taxon_area_annual_trends(prepared: DataFrame) -> DataFrame:
    """Yearly trend of every taxon in every area: where it grows or declines."""
    key = ["taxon_id", "area", "area_code"]
    yearly = count_by(complete_years(prepared), [*key, "year"])
    return linear_trend(yearly, "year", "n_obs", by=key)


def all_taxa_monthly_history(prepared: DataFrame,
                             cutoff: str | dt.date = FORECAST_START) -> DataFrame:
    """Monthly counts of every taxon before the first projected month."""
    counts = count_by(_before(prepared, cutoff), ["taxon_id", "month_start"])
    return counts.withColumns({"year": F.year("month_start"), "month": F.month("month_start")})


def all_taxa_monthly_fits(prepared: DataFrame,
                          cutoff: str | dt.date = FORECAST_START) -> DataFrame:
    """Per taxon and month of the year, the fit of count on year."""
    return linear_trend(all_taxa_monthly_history(prepared, cutoff), "year", "n_obs",
                        by=["taxon_id", "month"], keep_moments=True)


def all_taxa_monthly_trends(prepared: DataFrame,
                            cutoff: str | dt.date = FORECAST_START) -> DataFrame:
    """Every taxon's twelve monthly fits, without their moments."""
    return all_taxa_monthly_fits(prepared, cutoff).select(
        "taxon_id", "month", "n_years", *FIT_COLUMNS)


def all_taxa_monthly_forecast(prepared: DataFrame,
                              cutoff: str | dt.date = FORECAST_START,
                              horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Every taxon's next twelve months projected from its monthly fits."""
    fits = all_taxa_monthly_fits(prepared, cutoff)
    return seasonal_forecast(fits, cutoff, horizon, by=["taxon_id"]).select(
        "taxon_id", "month_start", "projected")


def all_taxa_timeline(prepared: DataFrame, cutoff: str | dt.date = FORECAST_START,
                      horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Every taxon's observed months followed by its projected months."""
    months = seasonal_timeline(all_taxa_monthly_history(prepared, cutoff), cutoff, horizon, by=["taxon_id"])
    return months.select("taxon_id", period_label(F.col("month_start")).alias("month_label"), "observed", "projected")


def forecast_backtest_months(prepared: DataFrame, end: str | dt.date = FORECAST_START) -> DataFrame:
    """The seasonal forecast made a year earlier, beside what was then observed.

    For each taxon and month of the twelve before ``end`` that has
    sightings: the count, the value of that month's line fitted on the
    years before (``projected``), and the count twelve months earlier
    (``last_year``).  All of a month of the year is one group, so one pass
    gives the three.
    """
    end = as_date(end)
    start, before = end.replace(year=end.year - 1), end.replace(year=end.year - 2)
    counts = count_by(_before(prepared, end), ["taxon_id", "month_start"]).withColumnRenamed("n_obs", "_count")
    month, count = F.col("month_start"), F.col("_count")
    past = counts.withColumns({"year": F.year(month), "month": F.month(month), "_past": F.when(month < F.lit(start), count)})
    fits = linear_trend(past, "year", "_past", by=["taxon_id", "month"], keep_moments=True, also={
        "month_start": F.max(F.when(month >= F.lit(start), month)),
        "n_obs": F.max(F.when(month >= F.lit(start), count)),
        "last_year": F.max(F.when((month >= F.lit(before)) & (month < F.lit(start)), count))})
    return fits.where(month.isNotNull()).select("taxon_id", "month_start", "n_obs",
                                                line_value(F.year(month).cast("double")).alias("projected"), "last_year")


def forecast_backtest(months: DataFrame) -> DataFrame:
    """Per taxon, the mean errors of the forecast and of repeating the year
    before, over the months of :func:`forecast_backtest_months` that have both."""
    compared = F.col("projected").isNotNull() & F.col("last_year").isNotNull()
    error = lambda value: F.when(compared, F.col(value) - F.col("n_obs"))
    return months.groupBy("taxon_id").agg(
        F.count(F.lit(1)).alias("n_observed"), F.count_if(compared).alias("n_compared"),
        F.avg(F.abs(error("projected"))).alias("trend_error"), F.avg(F.abs(error("last_year"))).alias("repeat_error"),
        F.avg(error("projected")).alias("trend_bias"))


# ---------------------------------------------------------------- entry points

def taxon_annual_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxon_annual_trend(prepared_from(spark, data_dir))


def taxon_monthly_history_job(spark, data_dir):
    return taxon_monthly_history(prepared_from(spark, data_dir))


def taxon_monthly_trends_job(spark, data_dir):
    return taxon_monthly_trends(prepared_from(spark, data_dir))


def taxon_monthly_forecast_job(spark, data_dir):
    return taxon_monthly_forecast(prepared_from(spark, data_dir))


def taxon_timeline_job(spark, data_dir):
    return taxon_timeline(prepared_from(spark, data_dir))


def taxon_trend_lines_job(spark, data_dir):
    return taxon_trend_lines(prepared_from(spark, data_dir))


def all_taxa_annual_trends_job(spark, data_dir):
    return all_taxa_annual_trends(prepared_from(spark, data_dir))


def taxon_area_annual_trends_job(spark, data_dir):
    return taxon_area_annual_trends(prepared_from(spark, data_dir))


def all_taxa_monthly_trends_job(spark, data_dir):
    return all_taxa_monthly_trends(prepared_from(spark, data_dir))


def all_taxa_monthly_forecast_job(spark, data_dir):
    return all_taxa_monthly_forecast(prepared_from(spark, data_dir))


def all_taxa_timeline_job(spark, data_dir):
    return all_taxa_timeline(prepared_from(spark, data_dir))


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compared months as a table of their own; return the errors per taxon."""
    out_dir = scratch_folder(spark, "forecast-backtest")
    write_table(forecast_backtest_months(prepared_from(spark, data_dir)), table_path(out_dir, "forecast_backtest_months"))
    return forecast_backtest(read_table(spark, out_dir, "forecast_backtest_months"))
