"""Reference SQL (DuckDB dialect) for the taxi hot-spot jobs, used by the tests.

Each statement reads the stored ``trips`` (and ``zones``) tables and states the
result in the plainest form: the neighbourhood is a band self-join and ranks are a
global sort. The jobs compute the same results with plans that scale.
"""

# Trips with a valid pickup time and point, as typed columns.
PARSED_TRIPS = r"""
parsed_raw AS (
  SELECT trip_id,
    CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
    string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',') AS parts
  FROM trips
),
parsed_pts AS (
  SELECT trip_id, pickup_ts,
    CASE WHEN len(parts) = 2
          AND regexp_full_match(trim(parts[1], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND regexp_full_match(trim(parts[2], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN true ELSE false END AS point_ok,
    parts
  FROM parsed_raw
),
parsed AS (
  SELECT trip_id, CAST(pickup_ts AS TIMESTAMP) AS pickup_ts,
         CAST(trim(parts[1], ' ') AS DOUBLE) AS lon, CAST(trim(parts[2], ' ') AS DOUBLE) AS lat
  FROM parsed_pts WHERE pickup_ts IS NOT NULL AND point_ok
)"""

CELLS = r"""
cells AS (
  SELECT CAST(floor(lon / 1e-2) AS INTEGER) AS x, CAST(floor(lat / 1e-2) AS INTEGER) AS y,
         CAST(day(pickup_ts) AS INTEGER) AS z, COUNT(*) AS n
  FROM parsed
  WHERE floor(lon / 1e-2) BETWEEN -7450 AND -7370 AND floor(lat / 1e-2) BETWEEN 4050 AND 4090
    AND day(pickup_ts) BETWEEN 1 AND 31
  GROUP BY 1, 2, 3
),
moments AS (
  SELECT SUM(n) / 102951.0 AS mean,
         sqrt(greatest(SUM(n * n) / 102951.0 - (SUM(n) / 102951.0) * (SUM(n) / 102951.0), 0)) AS s
  FROM cells
),
hoods AS (
  SELECT a.x, a.y, a.z, a.n, SUM(b.n) AS local_sum, COUNT(*) AS occupied,
         (least(a.x + 1, -7370) - greatest(a.x - 1, -7450) + 1)
         * (least(a.y + 1, 4090) - greatest(a.y - 1, 4050) + 1)
         * (least(a.z + 1, 31) - greatest(a.z - 1, 1) + 1) AS weight
  FROM cells a JOIN cells b
    ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
  GROUP BY a.x, a.y, a.z, a.n
)"""

PARSE_TRIPS_SQL = f"""
WITH {PARSED_TRIPS}
SELECT trip_id, pickup_ts, lon, lat, CAST(day(pickup_ts) AS INTEGER) AS day_of_month,
       CAST(dayofyear(pickup_ts) AS INTEGER) AS day_of_year
FROM parsed
"""

TRIP_REJECTS_SQL = f"""
WITH {PARSED_TRIPS}
SELECT trip_id,
  CASE WHEN pickup_ts IS NULL AND NOT point_ok THEN 'both'
       WHEN pickup_ts IS NULL THEN 'time' ELSE 'point' END AS reason
FROM parsed_pts WHERE pickup_ts IS NULL OR NOT point_ok
"""

TRIP_CELLS_SQL = f"""
WITH {PARSED_TRIPS}
SELECT trip_id, CAST(floor(lon / 1e-2) AS INTEGER) AS x, CAST(floor(lat / 1e-2) AS INTEGER) AS y,
       CAST(day(pickup_ts) AS INTEGER) AS z
FROM parsed
"""

CELL_COUNTS_SQL = f"""
WITH {PARSED_TRIPS}, {CELLS}
SELECT x, y, z, n FROM cells
"""

GRID_MOMENTS_SQL = f"""
WITH {PARSED_TRIPS}, {CELLS}
SELECT CAST(102951 AS BIGINT) AS cells, CAST(COALESCE((SELECT SUM(n) FROM cells), 0) AS BIGINT) AS points,
       COALESCE((SELECT SUM(n) FROM cells), 0) / 102951.0 AS mean,
       COALESCE((SELECT s FROM moments), 0) AS stddev
"""

CELL_NEIGHBOURHOODS_SQL = f"""
WITH {PARSED_TRIPS}, {CELLS}
SELECT x, y, z, n, local_sum, occupied, weight FROM hoods
"""

GI_STAR_SCORES_SQL = f"""
WITH {PARSED_TRIPS}, {CELLS}
SELECT h.x, h.y, h.z,
  CASE WHEN m.s > 0 THEN (h.local_sum - m.mean * h.weight)
       / (m.s * sqrt(h.weight * (102951 - h.weight) / 102950.0)) END AS gi_star
FROM hoods h, moments m
"""

HOT_CELL_ANALYSIS_SQL = f"""
WITH {PARSED_TRIPS}, {CELLS},
scored AS (
  SELECT h.x, h.y, h.z,
    CASE WHEN m.s > 0 THEN (h.local_sum - m.mean * h.weight)
         / (m.s * sqrt(h.weight * (102951 - h.weight) / 102950.0)) END AS g
  FROM hoods h, moments m
)
SELECT CAST(rank AS INTEGER) AS rank, x, y, z FROM (
  SELECT row_number() OVER (ORDER BY g DESC NULLS LAST, x, y, z) AS rank, x, y, z FROM scored
) WHERE rank <= 50
"""

HOT_CELLS_LEGACY_SQL = f"""
WITH {PARSED_TRIPS}, {CELLS},
scored AS (
  SELECT h.x, h.y, h.z,
    CASE WHEN m.s > 0 THEN (h.local_sum - m.mean * (h.weight - 1))
         / (m.s * sqrt((h.weight - 1) * (102951 - (h.weight - 1)) / 102950.0)) END AS g
  FROM hoods h, moments m
)
SELECT CAST(rank AS INTEGER) AS rank, x, y, z FROM (
  SELECT row_number() OVER (ORDER BY g DESC NULLS LAST, x, y, z) AS rank, x, y, z FROM scored
) WHERE rank <= 50
"""

MONTHLY_HOT_CELLS_SQL = f"""
WITH {PARSED_TRIPS},
mcells AS (
  SELECT strftime(pickup_ts, '%Y-%m') AS month,
         CAST(floor(lon / 1e-2) AS INTEGER) AS x, CAST(floor(lat / 1e-2) AS INTEGER) AS y,
         CAST(day(pickup_ts) AS INTEGER) AS z, COUNT(*) AS n
  FROM parsed
  WHERE floor(lon / 1e-2) BETWEEN -7450 AND -7370 AND floor(lat / 1e-2) BETWEEN 4050 AND 4090
  GROUP BY 1, 2, 3, 4
),
mm AS (
  SELECT month, SUM(n) / 102951.0 AS mean,
         sqrt(greatest(SUM(n * n) / 102951.0 - (SUM(n) / 102951.0) * (SUM(n) / 102951.0), 0)) AS s
  FROM mcells GROUP BY month
),
mh AS (
  SELECT a.month, a.x, a.y, a.z, SUM(b.n) AS local_sum,
         (least(a.x + 1, -7370) - greatest(a.x - 1, -7450) + 1)
         * (least(a.y + 1, 4090) - greatest(a.y - 1, 4050) + 1)
         * (least(a.z + 1, 31) - greatest(a.z - 1, 1) + 1) AS weight
  FROM mcells a JOIN mcells b ON a.month = b.month
    AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
  GROUP BY a.month, a.x, a.y, a.z
),
scored AS (
  SELECT h.month, h.x, h.y, h.z,
    CASE WHEN m.s > 0 THEN (h.local_sum - m.mean * h.weight)
         / (m.s * sqrt(h.weight * (102951 - h.weight) / 102950.0)) END AS g
  FROM mh h JOIN mm m ON h.month = m.month
)
SELECT month, CAST(rank AS INTEGER) AS rank, x, y, z FROM (
  SELECT month, row_number() OVER (PARTITION BY month ORDER BY g DESC NULLS LAST, x, y, z) AS rank,
         x, y, z FROM scored
) WHERE rank <= 50
"""

EMERGING_HOT_SPOTS_SQL = f"""
WITH {PARSED_TRIPS}, {CELLS},
days AS (
  SELECT x, y, CAST(d.day AS INTEGER) AS z FROM (SELECT DISTINCT x, y FROM cells), range(1, 32) d(day)
),
sums AS (
  SELECT a.x, a.y, a.z, COALESCE(SUM(b.n), 0) AS local_sum,
         (least(a.x + 1, -7370) - greatest(a.x - 1, -7450) + 1)
         * (least(a.y + 1, 4090) - greatest(a.y - 1, 4050) + 1)
         * (least(a.z + 1, 31) - greatest(a.z - 1, 1) + 1) AS weight
  FROM days a LEFT JOIN cells b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
  GROUP BY a.x, a.y, a.z
),
scored AS (
  SELECT x, y, z, CASE WHEN s > 0 THEN (local_sum - mean * weight)
         / (s * sqrt(weight * (102951 - weight) / 102950.0)) ELSE 0 END AS g
  FROM sums, moments
),
trends AS (
  SELECT a.x, a.y, SUM(CASE WHEN a.z < b.z THEN sign(b.g - a.g) ELSE 0 END) AS trend
  FROM scored a JOIN scored b ON a.x = b.x AND a.y = b.y GROUP BY a.x, a.y
),
ties AS (
  SELECT x, y, SUM(hot) AS hot_days, SUM(t * (t - 1) * (2 * t + 5)) AS tied
  FROM (SELECT x, y, g, COUNT(*) AS t, COUNT(*) FILTER (g > 1.96) AS hot FROM scored GROUP BY x, y, g)
  GROUP BY x, y
)
SELECT x, y, CAST(hot_days AS INTEGER) AS hot_days, CAST(trend AS INTEGER) AS trend,
       CASE WHEN trend = 0 THEN 0 ELSE (trend - sign(trend)) / sqrt((62310 - tied) / 18.0) END AS trend_z
FROM trends JOIN ties USING (x, y)
"""
