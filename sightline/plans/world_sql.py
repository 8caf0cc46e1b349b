"""Reference SQL (DuckDB dialect) for the world count reports."""

from sightline.plans.prepare_sql import REPAIRED_SIGHTINGS_SQL

PREPARED_MONTHLY_COUNTS_SQL = """
SELECT m.country_code, m.taxon_id, m.month_label, m.n_obs, c.iso2, c.iso3, c.country_name
FROM monthly_counts m LEFT JOIN countries c ON m.country_code = c.iso2
"""

_PREPARED = f"({PREPARED_MONTHLY_COUNTS_SQL})"

COUNTRY_JOIN_AUDIT_SQL = f"""
WITH b AS (SELECT (SELECT count(*) FROM monthly_counts) AS rows_before,
                  (SELECT count(*) FROM {_PREPARED}) AS rows_after,
                  (SELECT count(*) FROM monthly_counts m WHERE NOT EXISTS
                     (SELECT 1 FROM countries c WHERE c.iso2 = m.country_code)) AS rows_unmatched)
SELECT CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_unmatched AS BIGINT) AS rows_unmatched,
       CAST(rows_after - rows_before AS BIGINT) AS rows_added, rows_before = rows_after AS same_count
FROM b
"""

WORLD_BY_COUNTRY_SQL = f"""
SELECT country_name, CAST(sum(n_obs) AS BIGINT) AS n_obs FROM {_PREPARED}
WHERE taxon_id = 41 GROUP BY country_name
"""

WORLD_BY_MONTH_SQL = f"""
SELECT month_label, CAST(sum(n_obs) AS BIGINT) AS n_obs FROM {_PREPARED}
WHERE taxon_id = 41 GROUP BY month_label
"""


def _frames(where: str) -> str:
    return f"""
SELECT taxon_id, month_label, country_code, iso3, country_name, n_obs,
       max(n_obs) OVER (PARTITION BY taxon_id) AS scale_max
FROM {_PREPARED} {where}
"""


WORLD_MIGRATION_FRAMES_SQL = _frames("WHERE taxon_id IN (41, 10069)")
WORLD_MIGRATION_FRAMES_ALL_TAXA_SQL = _frames("")

WORLD_BY_COUNTRY_ALL_TAXA_SQL = f"""
SELECT taxon_id, country_name, CAST(sum(n_obs) AS BIGINT) AS n_obs FROM {_PREPARED}
GROUP BY taxon_id, country_name
"""

WORLD_TAXON_MONTH_TOTALS_SQL = f"""
SELECT taxon_id, month_label, CAST(sum(n_obs) AS BIGINT) AS n_obs FROM {_PREPARED}
GROUP BY taxon_id, month_label
"""

WORLD_TOP_COUNTRIES_PER_TAXON_SQL = f"""
SELECT taxon_id, country_name, n_obs FROM (
  SELECT *, row_number() OVER (PARTITION BY taxon_id ORDER BY n_obs DESC, country_name NULLS LAST) AS rk
  FROM ({WORLD_BY_COUNTRY_ALL_TAXA_SQL}) WHERE n_obs IS NOT NULL)
WHERE rk <= 20
"""

WORLD_COUNT_DUPLICATES_SQL = """
SELECT country_code, taxon_id, month_label, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT n_obs) + max(CASE WHEN n_obs IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS n_distinct_counts,
       count(DISTINCT n_obs) + max(CASE WHEN n_obs IS NULL THEN 1 ELSE 0 END) = 1 AS exact_repeats
FROM monthly_counts GROUP BY country_code, taxon_id, month_label HAVING count(*) >= 2
"""

WORLD_COUNTRY_MONTH_SHARE_SQL = f"""
WITH sums AS (SELECT taxon_id, month_label, country_name, CAST(sum(n_obs) AS BIGINT) AS n_obs
              FROM {_PREPARED} GROUP BY taxon_id, month_label, country_name)
SELECT taxon_id, month_label, country_name, n_obs,
       CAST(sum(n_obs) OVER (PARTITION BY taxon_id, month_label) AS BIGINT) AS month_total,
       CAST(n_obs AS DOUBLE)
         / NULLIF(CAST(sum(n_obs) OVER (PARTITION BY taxon_id, month_label) AS DOUBLE), 0) AS share
FROM sums
"""

RECONCILED_COUNTS_SQL = f"""
WITH home AS (SELECT country_code AS code FROM sightings WHERE country_code IS NOT NULL
              GROUP BY country_code ORDER BY count(*) DESC, country_code LIMIT 1),
s AS (SELECT taxon_id, strftime(month_start, '%Y-%m') AS month_label, count(DISTINCT obs_id) AS n
      FROM ({REPAIRED_SIGHTINGS_SQL}) JOIN home ON country_code = code GROUP BY ALL),
w AS (SELECT taxon_id, month_label, CAST(sum(coalesce(n_obs, 0)) AS BIGINT) AS n
      FROM (SELECT DISTINCT taxon_id, month_label, n_obs FROM monthly_counts JOIN home ON country_code = code) GROUP BY ALL)
SELECT coalesce(s.taxon_id, w.taxon_id) AS taxon_id, coalesce(s.month_label, w.month_label) AS month_label,
       coalesce(s.n, 0) AS n_sightings, coalesce(w.n, 0) AS n_world, coalesce(s.n, 0) - coalesce(w.n, 0) AS difference
FROM s FULL JOIN w ON s.taxon_id IS NOT DISTINCT FROM w.taxon_id AND s.month_label IS NOT DISTINCT FROM w.month_label
"""
