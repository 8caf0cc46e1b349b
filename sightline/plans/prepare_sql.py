"""Reference SQL (DuckDB dialect) for the preparation jobs and audits.

Tables are expected as views named like the Parquet tables.  The SQL states
each result from its definition, independently of the Spark plans, and the
tests compare both.
"""

# A decimal number with optional sign and fraction, white space around it.
_NUMBER = r"'\s*[+-]?(\d+\.?\d*|\.\d+)\s*'"


def _part(start: int, length: int) -> str:
    text = f"substr(event_text, {start}, {length})"
    return (f"CASE WHEN regexp_full_match({text}, {_NUMBER}) THEN "
            f"CAST(trunc(CAST(regexp_replace({text}, '\\s', '', 'g') AS DOUBLE)) AS INTEGER) END")


# Every sightings row with its date read from fixed character positions.
REPAIRED_SIGHTINGS_SQL = f"""
SELECT *,
  TRY_CAST(CASE WHEN year BETWEEN 1 AND 9999 AND month >= 0 AND day >= 0
           THEN printf('%04d-%02d-%02d', year, month, day) END AS DATE) AS event_date,
  TRY_CAST(CASE WHEN year BETWEEN 1 AND 9999 AND month >= 0
           THEN printf('%04d-%02d-01', year, month) END AS DATE) AS month_start
FROM (SELECT *, {_part(1, 4)} AS year, {_part(6, 2)} AS month, {_part(9, 2)} AS day
      FROM sightings)
"""

REPAIR_EVENT_DATES_SQL = f"""
SELECT obs_id, event_text, year, month, event_date, month_start
FROM ({REPAIRED_SIGHTINGS_SQL})
"""

# Rows that pass the date, study-period, taxon/coordinate and day checks.
SCREENED_SIGHTINGS_SQL = f"""
SELECT * FROM ({REPAIRED_SIGHTINGS_SQL})
WHERE month_start >= DATE '2017-01-01'
  AND taxon_id IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat)
  AND lon IS NOT NULL AND NOT isnan(lon) AND event_date IS NOT NULL
"""

NAMES_SQL = "SELECT taxon_id, min(taxon_name) AS taxon_name FROM taxon_names GROUP BY taxon_id"

PREPARED_SIGHTINGS_SQL = f"""
SELECT s.obs_id, s.event_date, s.month_start, s.year, s.month, s.lat, s.lon,
       s.country_code, s.area, a.area_code, s.taxon_id,
       coalesce(n.taxon_name, CAST(s.taxon_id AS VARCHAR)) AS taxon_name,
       s.scientific_name, s.taxon_rank, s.kingdom, s.phylum, s.taxon_class,
       s.taxon_order, s.family, s.genus
FROM ({SCREENED_SIGHTINGS_SQL}) s
LEFT JOIN ({NAMES_SQL}) n ON s.taxon_id = n.taxon_id
JOIN areas a ON s.area = a.area_name
"""

CLEANING_FUNNEL_SQL = f"""
WITH r AS ({REPAIRED_SIGHTINGS_SQL}),
steps AS (
  SELECT 1 AS step_no, 'raw' AS step, (SELECT count(*) FROM r) AS rows_left
  UNION ALL SELECT 2, 'valid_month', (SELECT count(*) FROM r WHERE month_start IS NOT NULL)
  UNION ALL SELECT 3, 'study_start', (SELECT count(*) FROM r WHERE month_start >= DATE '2017-01-01')
  UNION ALL SELECT 4, 'taxon_and_coordinates', (SELECT count(*) FROM r
      WHERE month_start >= DATE '2017-01-01' AND taxon_id IS NOT NULL AND lat IS NOT NULL
        AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon))
  UNION ALL SELECT 5, 'valid_day', (SELECT count(*) FROM ({SCREENED_SIGHTINGS_SQL}))
  UNION ALL SELECT 6, 'known_area', (SELECT count(*) FROM ({PREPARED_SIGHTINGS_SQL}))
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS BIGINT) AS rows_removed
FROM steps
"""

TAXON_NAME_COVERAGE_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE n.taxon_name IS NOT NULL) AS BIGINT) AS n_named,
       CAST(count(*) FILTER (WHERE n.taxon_name IS NULL) AS BIGINT) AS n_unnamed
FROM ({SCREENED_SIGHTINGS_SQL}) s LEFT JOIN ({NAMES_SQL}) n ON s.taxon_id = n.taxon_id
"""

UNNAMED_TAXA_SQL = f"""
SELECT s.taxon_id, CAST(count(*) AS BIGINT) AS n_rows
FROM ({SCREENED_SIGHTINGS_SQL}) s LEFT JOIN ({NAMES_SQL}) n ON s.taxon_id = n.taxon_id
WHERE n.taxon_name IS NULL
GROUP BY s.taxon_id
"""

AREA_JOIN_AUDIT_SQL = f"""
WITH s AS ({SCREENED_SIGHTINGS_SQL}),
b AS (SELECT count(*) AS rows_before,
             (SELECT count(*) FROM s JOIN areas a ON s.area = a.area_name) AS rows_after,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM areas a WHERE a.area_name = s.area))
               AS rows_unmatched
      FROM s)
SELECT CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_unmatched AS BIGINT) AS rows_unmatched,
       CAST(rows_after - (rows_before - rows_unmatched) AS BIGINT) AS rows_added,
       rows_before = rows_after AS same_count
FROM b
"""

UNMATCHED_AREA_VALUES_SQL = f"""
SELECT area, CAST(count(*) AS BIGINT) AS n_rows
FROM ({SCREENED_SIGHTINGS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM areas a WHERE a.area_name = s.area)
GROUP BY area
"""

REJECTED_SIGHTINGS_SQL = f"""
SELECT obs_id, event_text, area, taxon_id, lat, lon,
  CASE WHEN month_start IS NULL THEN 'valid_month'
       WHEN month_start < DATE '2017-01-01' THEN 'study_start'
       WHEN taxon_id IS NULL OR lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon)
         THEN 'taxon_and_coordinates'
       WHEN event_date IS NULL THEN 'valid_day'
       WHEN NOT EXISTS (SELECT 1 FROM areas a WHERE a.area_name = r.area) THEN 'known_area'
  END AS reason
FROM ({REPAIRED_SIGHTINGS_SQL}) r
WHERE month_start IS NULL OR month_start < DATE '2017-01-01'
   OR taxon_id IS NULL OR lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon)
   OR event_date IS NULL
   OR NOT EXISTS (SELECT 1 FROM areas a WHERE a.area_name = r.area)
"""

RAW_COUNTS_BY_YEAR_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS n_obs FROM ({REPAIRED_SIGHTINGS_SQL}) GROUP BY year
"""
