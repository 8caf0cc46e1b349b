"""Reference SQL (DuckDB dialect) for the descriptive reports.

Each constant states one report from its definition over the raw tables
(views named like the Parquet tables).  Rankings break ties on the group
keys, ascending, like the Spark reports, so results compare row for row.
"""

from sightline.plans.prepare_sql import PREPARED_SIGHTINGS_SQL

_PREPARED = f"({PREPARED_SIGHTINGS_SQL})"
# Prepared rows of the complete years 2017 to 2022.
_COMPLETE = f"(SELECT * FROM {_PREPARED} WHERE event_date < DATE '2023-01-01')"
_FOCUS = f"(SELECT * FROM {_COMPLETE} WHERE taxon_id = 12727)"
_FOCUS_2022 = f"(SELECT * FROM {_PREPARED} WHERE taxon_id = 12727 AND year = 2022)"
_ALL_2022 = f"(SELECT * FROM {_PREPARED} WHERE year = 2022)"

TOP_AREAS_SQL = f"""
SELECT area, CAST(count(*) AS BIGINT) AS n_obs FROM {_COMPLETE}
GROUP BY area ORDER BY n_obs DESC, area LIMIT 15
"""

AREA_COUNTS_MAP_SQL = f"""
WITH c AS (SELECT area, area_code, CAST(count(*) AS BIGINT) AS n_obs FROM {_COMPLETE}
           GROUP BY area, area_code)
SELECT *, (SELECT max(n_obs) FROM c) AS scale_max FROM c
"""

AREA_COVARIATES_SQL = f"""
SELECT c.area, c.area_code, c.n_obs, st.surface, st.population
FROM (SELECT area, area_code, CAST(count(*) AS BIGINT) AS n_obs FROM {_COMPLETE}
      GROUP BY area, area_code) c
JOIN area_stats st ON c.area_code = st.stats_code
"""

# Pearson r from centred sums, NULL (not NaN) for fewer than two pairs or a
# constant side.
def _pearson(y: str, x: str) -> str:
    py = f"CASE WHEN {x} IS NOT NULL THEN {y} END"
    px = f"CASE WHEN {y} IS NOT NULL THEN {x} END"
    return (f"CASE WHEN min({py}) < max({py}) AND min({px}) < max({px}) THEN "
            f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / "
            f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")


AREA_CORRELATIONS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_areas,
       {_pearson('n_obs', 'population')} AS r_population,
       {_pearson('n_obs', 'surface')} AS r_surface
FROM ({AREA_COVARIATES_SQL})
"""

POPULATION_MAP_SQL = f"""
WITH c AS (SELECT area, area_code, population FROM ({AREA_COVARIATES_SQL}))
SELECT *, (SELECT max(population) FROM c) AS scale_max FROM c
"""

AREA_TAXON_COUNTS_SQL = f"""
SELECT area, area_code, taxon_id, taxon_name, CAST(count(*) AS BIGINT) AS n_obs
FROM {_COMPLETE} GROUP BY area, area_code, taxon_id, taxon_name
"""

TOP_TAXA_SQL = f"""
SELECT taxon_id, taxon_name, CAST(count(*) AS BIGINT) AS n_obs FROM {_COMPLETE}
GROUP BY taxon_id, taxon_name ORDER BY n_obs DESC, taxon_id LIMIT 25
"""

TOP_TAXA_PER_AREA_SQL = f"""
SELECT area, taxon_id, n_obs, CAST(rank_in_area AS INTEGER) AS rank_in_area FROM (
  SELECT area, taxon_id, n_obs,
         row_number() OVER (PARTITION BY area ORDER BY n_obs DESC, taxon_id) AS rank_in_area
  FROM ({AREA_TAXON_COUNTS_SQL}))
WHERE rank_in_area <= 25
"""

TOP_AREAS_PER_TAXON_SQL = f"""
SELECT taxon_id, area, area_code, n_obs FROM (
  SELECT *, row_number() OVER (PARTITION BY taxon_id ORDER BY n_obs DESC, area) AS rk
  FROM ({AREA_TAXON_COUNTS_SQL}))
WHERE rk <= 20
"""

TAXON_AREA_CORRELATIONS_SQL = f"""
SELECT c.taxon_id, CAST(count(*) AS BIGINT) AS n_areas,
       {_pearson('c.n_obs', 'st.population')} AS r_population,
       {_pearson('c.n_obs', 'st.surface')} AS r_surface
FROM ({AREA_TAXON_COUNTS_SQL}) c JOIN area_stats st ON c.area_code = st.stats_code
GROUP BY c.taxon_id
"""

AREA_MONTHLY_SERIES_SQL = f"""
SELECT area, area_code, month_start, CAST(count(*) AS BIGINT) AS n_obs,
       CAST(count(DISTINCT taxon_id) AS BIGINT) AS n_taxa
FROM {_PREPARED} GROUP BY area, area_code, month_start
"""

TAXON_RICHNESS_BY_AREA_YEAR_SQL = f"""
SELECT area, area_code, year, CAST(count(DISTINCT taxon_id) AS BIGINT) AS n_taxa,
       CAST(count(*) AS BIGINT) AS n_obs
FROM {_COMPLETE} GROUP BY area, area_code, year
"""

FIRST_PREPARED_ROWS_SQL = f"SELECT * FROM {_PREPARED} ORDER BY obs_id LIMIT 20"

TAXON_BY_AREA_SQL = f"""
SELECT area, area_code, CAST(count(*) AS BIGINT) AS n_obs FROM {_FOCUS} GROUP BY area, area_code
"""

TAXON_TOP_AREAS_SQL = f"SELECT * FROM ({TAXON_BY_AREA_SQL}) ORDER BY n_obs DESC, area LIMIT 20"

TAXON_BY_YEAR_SQL = f"SELECT year, CAST(count(*) AS BIGINT) AS n_obs FROM {_FOCUS} GROUP BY year"

TAXON_BY_MONTH_SQL = f"""
SELECT month_start, CAST(count(*) AS BIGINT) AS n_obs FROM {_FOCUS} GROUP BY month_start
"""

TAXON_YEAR_FRAMES_SQL = f"""
WITH c AS (SELECT year, area, area_code, CAST(count(*) AS BIGINT) AS n_obs FROM {_FOCUS}
           GROUP BY year, area, area_code)
SELECT *, (SELECT max(n_obs) FROM c) AS scale_max FROM c
"""

TAXON_SEASON_FRAMES_SQL = f"""
WITH c AS (SELECT month, area, area_code, CAST(count(*) AS BIGINT) AS n_obs FROM {_FOCUS}
           GROUP BY month, area, area_code)
SELECT *, (SELECT max(n_obs) FROM c) AS scale_max FROM c
"""

TAXON_YEAR_MAP_SQL = f"""
WITH c AS (SELECT area, area_code, CAST(count(*) AS BIGINT) AS n_obs FROM {_FOCUS_2022}
           GROUP BY area, area_code)
SELECT *, (SELECT max(n_obs) FROM c) AS scale_max FROM c
"""

TAXON_MONTHS_IN_YEAR_SQL = f"""
SELECT month, CAST(count(*) AS BIGINT) AS n_obs FROM {_FOCUS_2022} GROUP BY month
"""

TAXON_BY_YEAR_AND_MONTH_SQL = f"""
SELECT year, month, CAST(count(*) AS BIGINT) AS n_obs FROM {_FOCUS} GROUP BY year, month
"""


def _box(points: str, keys: str) -> str:
    """Hazen quartiles, whiskers and outlier flags over ``points``."""
    return f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY n_obs) AS pos,
                  count(*) OVER (PARTITION BY {keys}) AS n FROM ({points})),
h AS (SELECT *, least(greatest(n * 0.25 + 0.5, 1), n) AS h1,
                least(greatest(n * 0.5 + 0.5, 1), n) AS h2,
                least(greatest(n * 0.75 + 0.5, 1), n) AS h3 FROM p),
q AS (SELECT {keys},
        max(CASE WHEN pos = floor(h1) THEN n_obs END)
          + (max(h1) - floor(max(h1))) * (max(CASE WHEN pos = ceil(h1) THEN n_obs END)
                                          - max(CASE WHEN pos = floor(h1) THEN n_obs END)) AS q1,
        max(CASE WHEN pos = floor(h2) THEN n_obs END)
          + (max(h2) - floor(max(h2))) * (max(CASE WHEN pos = ceil(h2) THEN n_obs END)
                                          - max(CASE WHEN pos = floor(h2) THEN n_obs END)) AS median,
        max(CASE WHEN pos = floor(h3) THEN n_obs END)
          + (max(h3) - floor(max(h3))) * (max(CASE WHEN pos = ceil(h3) THEN n_obs END)
                                          - max(CASE WHEN pos = floor(h3) THEN n_obs END)) AS q3
      FROM h GROUP BY {keys}),
j AS (SELECT p.*, CAST(q.q1 AS DOUBLE) AS q1, CAST(q.median AS DOUBLE) AS median,
             CAST(q.q3 AS DOUBLE) AS q3 FROM p JOIN q USING ({keys}))
SELECT *,
  min(CASE WHEN n_obs >= q1 - 1.5 * (q3 - q1) THEN n_obs END) OVER (PARTITION BY {keys}) AS lower_whisker,
  max(CASE WHEN n_obs <= q3 + 1.5 * (q3 - q1) THEN n_obs END) OVER (PARTITION BY {keys}) AS upper_whisker,
  n_obs < q1 - 1.5 * (q3 - q1) OR n_obs > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM j
"""


TAXON_SEASONALITY_BOX_SQL = f"""
SELECT year, month, n_obs, q1, median, q3, lower_whisker, upper_whisker, is_outlier
FROM ({_box(TAXON_BY_YEAR_AND_MONTH_SQL, 'month')})
"""

TAXON_MONTH_MEANS_SQL = f"""
SELECT month, CAST(count(*) AS BIGINT) AS n_areas, avg(n) AS mean_per_area
FROM (SELECT area, month, count(*) AS n FROM {_FOCUS_2022} GROUP BY area, month)
GROUP BY month
"""

TAXON_AREA_MEANS_SQL = f"""
SELECT area, area_code, CAST(count(*) AS BIGINT) AS n_months, avg(n) AS mean_per_month
FROM (SELECT area, area_code, month, count(*) AS n FROM {_FOCUS_2022}
      GROUP BY area, area_code, month)
GROUP BY area, area_code
"""


def _summary(values: str, value: str, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
SELECT {keys}CAST(count({value}) AS BIGINT) AS n_values, avg({value}) AS mean,
       stddev_samp({value}) AS stddev, CAST(min({value}) AS DOUBLE) AS min,
       quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
       quantile_cont({value}, 0.75) AS q3, CAST(max({value}) AS DOUBLE) AS max
FROM ({values}) {group}
"""


TAXON_MONTH_MEANS_SUMMARY_SQL = _summary(TAXON_MONTH_MEANS_SQL, "mean_per_area")
TAXON_AREA_MEANS_SUMMARY_SQL = _summary(TAXON_AREA_MEANS_SQL, "mean_per_month")

ALL_TAXA_YEAR_FRAMES_SQL = f"""
SELECT *, max(n_obs) OVER (PARTITION BY taxon_id) AS scale_max FROM (
  SELECT taxon_id, year, area, area_code, CAST(count(*) AS BIGINT) AS n_obs FROM {_COMPLETE}
  GROUP BY taxon_id, year, area, area_code)
"""

ALL_TAXA_SEASON_FRAMES_SQL = f"""
SELECT *, max(n_obs) OVER (PARTITION BY taxon_id) AS scale_max FROM (
  SELECT taxon_id, month, area, area_code, CAST(count(*) AS BIGINT) AS n_obs FROM {_COMPLETE}
  GROUP BY taxon_id, month, area, area_code)
"""

ALL_TAXA_SEASONALITY_BOX_SQL = f"""
SELECT taxon_id, year, month, n_obs, q1, median, q3, lower_whisker, upper_whisker, is_outlier
FROM ({_box(f"SELECT taxon_id, year, month, CAST(count(*) AS BIGINT) AS n_obs FROM {_COMPLETE} GROUP BY taxon_id, year, month", 'taxon_id, month')})
"""

ALL_TAXA_MONTH_MEANS_SQL = f"""
SELECT taxon_id, month, CAST(count(*) AS BIGINT) AS n_areas, avg(n) AS mean_per_area
FROM (SELECT taxon_id, area, month, count(*) AS n FROM {_ALL_2022} GROUP BY taxon_id, area, month)
GROUP BY taxon_id, month
"""

ALL_TAXA_MONTH_MEANS_SUMMARY_SQL = _summary(ALL_TAXA_MONTH_MEANS_SQL, "mean_per_area", "taxon_id")

ALL_TAXA_AREA_MEANS_SQL = f"""
SELECT taxon_id, area, area_code, CAST(count(*) AS BIGINT) AS n_months, avg(n) AS mean_per_month
FROM (SELECT taxon_id, area, area_code, month, count(*) AS n FROM {_ALL_2022}
      GROUP BY taxon_id, area, area_code, month)
GROUP BY taxon_id, area, area_code
"""

FAMILY_AREA_COUNTS_SQL = f"""
SELECT family, area, area_code, CAST(count(*) AS BIGINT) AS n_obs,
       CAST(count(DISTINCT taxon_id) AS BIGINT) AS n_taxa
FROM {_COMPLETE} GROUP BY family, area, area_code
"""

TAXON_PEAK_MONTHS_SQL = f"""
SELECT taxon_id, month AS peak_month, n_obs, n_total, n_obs / n_total AS share FROM (
  SELECT taxon_id, month, n_obs, sum(n_obs) OVER (PARTITION BY taxon_id) AS n_total,
         row_number() OVER (PARTITION BY taxon_id ORDER BY n_obs DESC, month) AS rk
  FROM (SELECT taxon_id, month, CAST(count(*) AS BIGINT) AS n_obs FROM {_COMPLETE}
        GROUP BY taxon_id, month))
WHERE rk = 1
"""

AREA_SEASON_PEAKS_SQL = f"""
SELECT area, area_code, taxon_id, month AS peak_month, n_obs, n_total FROM (
  SELECT *, sum(n_obs) OVER (PARTITION BY area, area_code, taxon_id) AS n_total,
         row_number() OVER (PARTITION BY area, area_code, taxon_id ORDER BY n_obs DESC, month) AS rk
  FROM (SELECT area, area_code, taxon_id, month, CAST(count(*) AS BIGINT) AS n_obs
        FROM {_COMPLETE} GROUP BY area, area_code, taxon_id, month))
WHERE rk = 1
"""
