"""Reference SQL (DuckDB dialect) for the reports over outings."""

from sightline.plans.prepare_sql import PREPARED_SIGHTINGS_SQL

_SEEN = f"""seen AS (
  SELECT DISTINCT o.observer_id, p.event_date, p.area, p.taxon_id
  FROM ({PREPARED_SIGHTINGS_SQL}) p JOIN sighting_observers o ON p.obs_id = o.obs_id
  WHERE o.observer_id IS NOT NULL AND p.event_date < DATE '2023-01-01'),
trips AS (SELECT DISTINCT observer_id, event_date, area FROM seen)"""

OUTING_SHARES_SQL = f"""
WITH {_SEEN},
years AS (SELECT year(event_date) AS year, count(*) AS n FROM trips GROUP BY 1),
found AS (SELECT taxon_id, year(event_date) AS year, count(*) AS n FROM seen GROUP BY ALL)
SELECT t.taxon_id, y.year, coalesce(f.n, 0) AS n_outings, y.n AS all_outings, coalesce(f.n, 0) / y.n AS share
FROM (SELECT DISTINCT taxon_id FROM seen) t CROSS JOIN years y
LEFT JOIN found f ON f.taxon_id = t.taxon_id AND f.year = y.year
"""

TAXA_SEEN_TOGETHER_SQL = f"""
WITH {_SEEN},
k AS (SELECT taxon_id, count(*) AS n FROM seen GROUP BY taxon_id),
p AS (SELECT a.taxon_id AS taxon_a, b.taxon_id AS taxon_b, count(*) AS n_together
      FROM seen a JOIN seen b USING (observer_id, event_date, area) WHERE a.taxon_id < b.taxon_id GROUP BY ALL)
SELECT taxon_a, taxon_b, n_together, a.n AS n_a, b.n AS n_b,
       n_together * (SELECT count(*) FROM trips) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN k a ON a.taxon_id = taxon_a JOIN k b ON b.taxon_id = taxon_b
"""
