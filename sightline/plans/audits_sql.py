"""Reference SQL (DuckDB dialect) for the raw-table audits."""

SIGHTINGS_ID_UNIQUENESS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT obs_id FROM sightings)) AS BIGINT) AS n_distinct_ids,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT obs_id FROM sightings)) AS is_unique
FROM sightings
"""

DUPLICATE_OBS_IDS_SQL = """
SELECT obs_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sightings s2
                                   WHERE s2.obs_id IS NOT DISTINCT FROM s.obs_id)) AS BIGINT) AS n_versions
FROM sightings s GROUP BY obs_id HAVING count(*) >= 2
"""

TAXON_NAME_DUPLICATES_SQL = """
SELECT taxon_id, CAST(count(*) AS BIGINT) AS n_rows FROM taxon_names
GROUP BY taxon_id HAVING count(*) >= 2
"""

DEDUPE_TAXON_NAMES_SQL = "SELECT taxon_id, min(taxon_name) AS taxon_name FROM taxon_names GROUP BY taxon_id"

AREA_LOOKUP_KEY_AUDIT_SQL = """
SELECT 'area_name' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_repeated_values,
       count(*) FILTER (WHERE n > 1) = 0 AS passes
FROM (SELECT area_name, count(*) AS n FROM areas GROUP BY area_name)
UNION ALL
SELECT 'area_code', CAST(count(*) FILTER (WHERE n > 1) AS BIGINT), count(*) FILTER (WHERE n > 1) = 0
FROM (SELECT area_code, count(*) AS n FROM areas GROUP BY area_code)
"""

TAXON_NAMES_TAIL_SQL = ("SELECT taxon_id, taxon_name FROM taxon_names "
                        "ORDER BY taxon_id DESC NULLS LAST, taxon_name DESC NULLS LAST LIMIT 20")
