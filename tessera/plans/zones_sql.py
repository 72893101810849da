"""Reference SQL (DuckDB dialect) for the hot-zone jobs: a plain theta join."""

from tessera.plans.hotspots_sql import PARSED_TRIPS

NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

# Zone rows whose rectangle parses, with their stored corners.
PARSED_ZONES = rf"""
zparts AS (SELECT rectangle, string_split(rectangle, ',') AS p FROM zones),
zok AS (
  SELECT rectangle,
    CAST(trim(p[1], ' ') AS DOUBLE) AS x1, CAST(trim(p[2], ' ') AS DOUBLE) AS y1,
    CAST(trim(p[3], ' ') AS DOUBLE) AS x2, CAST(trim(p[4], ' ') AS DOUBLE) AS y2
  FROM zparts
  WHERE len(p) = 4 AND regexp_full_match(trim(p[1], ' '), {NUMBER})
    AND regexp_full_match(trim(p[2], ' '), {NUMBER}) AND regexp_full_match(trim(p[3], ' '), {NUMBER})
    AND regexp_full_match(trim(p[4], ' '), {NUMBER})
)"""

# Trip rows with a valid pickup point (time ignored).
POINTS = rf"""
tparts AS (
  SELECT trip_id, string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',') AS p FROM trips
),
pts AS (
  SELECT trip_id, CAST(trim(p[1], ' ') AS DOUBLE) AS lon, CAST(trim(p[2], ' ') AS DOUBLE) AS lat
  FROM tparts
  WHERE len(p) = 2 AND regexp_full_match(trim(p[1], ' '), {NUMBER})
    AND regexp_full_match(trim(p[2], ' '), {NUMBER})
)"""

INSIDE = """lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)"""

ZONE_BOUNDS_SQL = f"""
WITH {PARSED_ZONES}
SELECT rectangle, x1, y1, x2, y2, least(x1, x2) AS min_lon, greatest(x1, x2) AS max_lon,
       least(y1, y2) AS min_lat, greatest(y1, y2) AS max_lat
FROM zok
"""

POINTS_IN_ZONES_SQL = f"""
WITH {PARSED_ZONES}, {POINTS}
SELECT rectangle, trip_id, lon, lat FROM zok JOIN pts ON {INSIDE}
"""

HOT_ZONE_ANALYSIS_SQL = f"""
WITH {PARSED_ZONES}, {POINTS}
SELECT rectangle, COUNT(*) AS point_count FROM zok JOIN pts ON {INSIDE} GROUP BY rectangle
"""

HOT_ZONES_ALL_SQL = f"""
WITH {PARSED_ZONES}, {POINTS},
dz AS (SELECT DISTINCT rectangle, x1, y1, x2, y2 FROM zok)
SELECT rectangle, CAST(COUNT(trip_id) AS BIGINT) AS point_count
FROM dz LEFT JOIN pts ON {INSIDE} GROUP BY rectangle
"""

HOT_ZONES_BY_CORNERS_SQL = f"""
WITH {PARSED_ZONES}, {POINTS},
c AS (SELECT rectangle, COUNT(*) AS point_count FROM zok JOIN pts ON {INSIDE} GROUP BY rectangle),
k AS (SELECT DISTINCT rectangle, x1, y1, x2, y2 FROM zok)
SELECT CAST(row_number() OVER (ORDER BY x1 DESC, y1 DESC, x2 DESC, y2 DESC, c.rectangle) AS INTEGER)
         AS position, c.rectangle, point_count
FROM c JOIN k ON c.rectangle = k.rectangle
"""

ZONE_DAILY_COUNTS_SQL = f"""
WITH {PARSED_TRIPS}, {PARSED_ZONES},
dz AS (SELECT DISTINCT rectangle, x1, y1, x2, y2 FROM zok)
SELECT rectangle, CAST(day(pickup_ts) AS INTEGER) AS day_of_month, COUNT(*) AS point_count
FROM dz JOIN parsed ON {INSIDE} GROUP BY 1, 2
"""

ZONE_HOURLY_COUNTS_SQL = f"""
WITH {PARSED_TRIPS}, {PARSED_ZONES},
dz AS (SELECT DISTINCT rectangle, x1, y1, x2, y2 FROM zok)
SELECT rectangle, CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS point_count
FROM dz JOIN parsed ON {INSIDE} GROUP BY 1, 2
"""
