"""Reference SQL (DuckDB dialect) for the spring arrivals."""

from sightline.plans.prepare_sql import PREPARED_SIGHTINGS_SQL

SPRING_ARRIVALS_SQL = f"""
WITH ranked AS (
  SELECT taxon_id, area, year, dayofyear(event_date) AS day,
         row_number() OVER (PARTITION BY taxon_id, area, year ORDER BY event_date) AS i,
         count(*) OVER (PARTITION BY taxon_id, area, year) AS n
  FROM ({PREPARED_SIGHTINGS_SQL}) WHERE event_date < DATE '2023-01-01' AND month <= 6),
arrivals AS (SELECT taxon_id, area, year, max(n) AS n, min(day) FILTER (WHERE 10 * i >= n) AS day
             FROM ranked GROUP BY taxon_id, area, year)
SELECT taxon_id, area, CAST(sum(n) AS BIGINT) AS n_obs, count(*) AS n_years, avg(day) AS mean_arrival,
       CASE WHEN count(*) > 1 THEN CASE WHEN min(day) = max(day) THEN 0 ELSE regr_slope(day, year) END END AS days_per_year
FROM arrivals GROUP BY taxon_id, area
"""
