"""Reference SQL (DuckDB dialect) for the final results of the counting
streams, stated over the whole sightings table."""

from sightline.plans import prepare_sql

STREAM_TAXON_MONTH_COUNTS_SQL = f"""
SELECT taxon_id, month_start, CAST(count(*) AS BIGINT) AS n_obs
FROM ({prepare_sql.PREPARED_SIGHTINGS_SQL}) GROUP BY taxon_id, month_start
"""

STREAM_AREA_DAY_COUNTS_SQL = f"""
SELECT area_code, event_date, CAST(count(*) AS BIGINT) AS n_obs,
       CAST(count(DISTINCT taxon_id) AS BIGINT) AS n_taxa
FROM ({prepare_sql.PREPARED_SIGHTINGS_SQL}) GROUP BY area_code, event_date
"""

STREAM_FIRST_RECORDS_SQL = f"""
SELECT taxon_id, area, event_date AS first_date, min(obs_id) AS first_obs_id
FROM ({prepare_sql.PREPARED_SIGHTINGS_SQL}) GROUP BY taxon_id, area, event_date
QUALIFY row_number() OVER (PARTITION BY taxon_id, area ORDER BY event_date) = 1
"""
