"""Reference SQL (DuckDB dialect) for the taxonomy lookup and the place reports."""

from sightline.plans.prepare_sql import NAMES_SQL, PREPARED_SIGHTINGS_SQL, SCREENED_SIGHTINGS_SQL

TAXONOMY_SQL = """
WITH v AS (
  SELECT taxon_id, scientific_name, taxon_rank, kingdom, phylum, taxon_class, taxon_order, family, genus, count(*) AS n,
         coalesce(scientific_name, taxon_rank, kingdom, phylum, taxon_class, taxon_order, family, genus) IS NULL AS blank
  FROM sightings WHERE taxon_id IS NOT NULL GROUP BY ALL)
SELECT taxon_id, scientific_name, taxon_rank, kingdom, phylum, taxon_class, taxon_order, family, genus,
       CAST(sum(n) OVER w AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT blank) OVER w AS BIGINT) AS n_versions
FROM v WINDOW w AS (PARTITION BY taxon_id)
QUALIFY row_number() OVER (PARTITION BY taxon_id ORDER BY blank, n DESC, scientific_name NULLS LAST, taxon_rank NULLS LAST,
  kingdom NULLS LAST, phylum NULLS LAST, taxon_class NULLS LAST, taxon_order NULLS LAST, family NULLS LAST, genus NULLS LAST) = 1
"""


def _alike(text: str) -> str:
    return f"nfc_normalize(lower(trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))))"


RECOVERED_SIGHTINGS_SQL = f"""
WITH names AS (SELECT {_alike('area_name')} AS alike, min(area_name) AS area_name, min(area_code) AS area_code
               FROM areas GROUP BY 1 HAVING count(*) = 1)
SELECT s.obs_id, s.event_date, s.month_start, s.year, s.month, s.lat, s.lon, s.country_code, a.area_name AS area, a.area_code,
       s.taxon_id, coalesce(n.taxon_name, CAST(s.taxon_id AS VARCHAR)) AS taxon_name, s.scientific_name, s.taxon_rank,
       s.kingdom, s.phylum, s.taxon_class, s.taxon_order, s.family, s.genus, s.area AS area_text
FROM ({SCREENED_SIGHTINGS_SQL}) s
LEFT JOIN ({NAMES_SQL}) n ON s.taxon_id = n.taxon_id
JOIN names a ON {_alike('s.area')} = a.alike
WHERE s.area NOT IN (SELECT area_name FROM areas)
"""


def _quantile(column: str, p: float, by: str) -> str:
    """The value at position n * p + 0.5 of each group, straight between neighbours."""
    place = f"least(greatest(n * {p} + 0.5, 1), n)"
    return (f"SELECT {by}, max(v) FILTER (WHERE i = floor({place})) * (1 - max({place} - floor({place})))"
            f" + max(v) FILTER (WHERE i = ceil({place})) * max({place} - floor({place})) AS q"
            f" FROM (SELECT {by}, {column} AS v, row_number() OVER (PARTITION BY {by} ORDER BY {column}) AS i,"
            f" count(*) OVER (PARTITION BY {by}) AS n FROM rows) GROUP BY {by}")


MISPLACED_SIGHTINGS_SQL = f"""
WITH rows AS ({PREPARED_SIGHTINGS_SQL}),
r AS (SELECT area, a1.q - 1.5 * (a3.q - a1.q) AS lat_low, a3.q + 1.5 * (a3.q - a1.q) AS lat_high,
             o1.q - 1.5 * (o3.q - o1.q) AS lon_low, o3.q + 1.5 * (o3.q - o1.q) AS lon_high
      FROM ({_quantile('lat', 0.25, 'area')}) a1 JOIN ({_quantile('lat', 0.75, 'area')}) a3 USING (area)
      JOIN ({_quantile('lon', 0.25, 'area')}) o1 USING (area) JOIN ({_quantile('lon', 0.75, 'area')}) o3 USING (area))
SELECT obs_id, event_date, taxon_id, area, area_code, lat, lon, lat_low, lat_high, lon_low, lon_high
FROM rows JOIN r USING (area)
WHERE lat < lat_low OR lat > lat_high OR lon < lon_low OR lon > lon_high
"""

MIGRATION_TRACKS_SQL = f"""
WITH rows AS (SELECT * FROM ({PREPARED_SIGHTINGS_SQL}) WHERE event_date < DATE '2023-01-01')
SELECT taxon_id, month, CAST(count(*) AS BIGINT) AS n_obs, CAST(count(DISTINCT area) AS BIGINT) AS n_areas,
       median(lat) AS mid_lat, median(lon) AS mid_lon
FROM rows GROUP BY taxon_id, month
"""

AREA_SIMILARITY_SQL = f"""
WITH c AS (SELECT area, taxon_id, count(*) AS n FROM ({PREPARED_SIGHTINGS_SQL})
           WHERE event_date < DATE '2023-01-01' GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY area) AS share FROM c),
k AS (SELECT area, count(*) AS taxa FROM c GROUP BY area),
p AS (SELECT a.area AS area_a, b.area AS area_b, count(*) AS shared, sum(least(a.share, b.share)) AS alike
      FROM s a JOIN s b ON a.taxon_id = b.taxon_id AND a.area < b.area GROUP BY ALL)
SELECT a.area AS area_a, b.area AS area_b, coalesce(shared, 0) AS n_shared, a.taxa + b.taxa - coalesce(shared, 0) AS n_either,
       coalesce(shared, 0) / (a.taxa + b.taxa - coalesce(shared, 0)) AS taxa_similarity, coalesce(alike, 0) AS share_similarity
FROM k a JOIN k b ON a.area < b.area LEFT JOIN p ON p.area_a = a.area AND p.area_b = b.area
"""

LOCATED_SIGHTINGS_SQL = f"""
WITH names AS (SELECT {_alike('area_name')} AS alike FROM areas GROUP BY 1 HAVING count(*) = 1),
rows AS (SELECT * FROM ({SCREENED_SIGHTINGS_SQL})
         WHERE area IS NULL OR (area NOT IN (SELECT area_name FROM areas) AND {_alike('area')} NOT IN (SELECT alike FROM names))),
places AS (SELECT lat, lon, min(area) AS area, arg_min(area_code, area) AS area_code FROM ({PREPARED_SIGHTINGS_SQL})
           WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) GROUP BY lat, lon),
near AS (SELECT q.lat, q.lon, min(struct_pack(km := 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.lat - q.lat) / 2), 2)
                + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(p.lon - q.lon) / 2), 2)))),
                area := p.area, area_code := p.area_code)) AS best
         FROM (SELECT DISTINCT lat, lon FROM rows WHERE abs(lat) <= 90 AND abs(lon) <= 180) q CROSS JOIN places p GROUP BY q.lat, q.lon)
SELECT obs_id, event_date, taxon_id, rows.lat, rows.lon, rows.area AS area_text,
       best.area AS area, best.area_code AS area_code, best.km AS distance_km
FROM rows LEFT JOIN near ON rows.lat = near.lat AND rows.lon = near.lon
"""
