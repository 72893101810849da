"""Reference SQL (DuckDB dialect) for the rating-feed jobs, used by the tests.

Positions are a global ``row_number()``; bands, blocks and turns are plain
arithmetic on it. The jobs compute the same rows without a global window.
"""

# Every feed line with its parsed fields and whether it loads.
PARSED_LINES = r"""
split_lines AS (
  SELECT line_id, line,
    string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g'), '::') AS p
  FROM rating_lines
),
fields AS (
  SELECT line_id, line, len(p) = 4 AS four,
    trim(p[1], ' ') AS u, trim(p[2], ' ') AS m, trim(p[3], ' ') AS r, trim(p[4], ' ') AS t
  FROM split_lines
),
parsed AS (
  SELECT line_id, line,
    COALESCE(four AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
      AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL
      AND regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL, false) AS loads,
    u, m, r
  FROM fields
),
loaded AS (
  SELECT line_id, CAST(u AS BIGINT) AS userid, CAST(m AS BIGINT) AS movieid,
         CAST(r AS DOUBLE) AS rating
  FROM parsed WHERE loads
),
kept AS (
  SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS position,
         COUNT(*) OVER () AS total
  FROM loaded WHERE rating BETWEEN 0 AND 5
),
layouts AS (
  SELECT *,
    CAST(CASE WHEN rating <= 1 THEN 0 WHEN rating <= 2 THEN 1 WHEN rating <= 3 THEN 2
              WHEN rating <= 4 THEN 3 ELSE 4 END AS INTEGER) AS range_fragment,
    CAST(floor(position * 5 / total) AS INTEGER) AS block_fragment,
    CAST(position % 5 AS INTEGER) AS rr_fragment
  FROM kept
)"""

LOAD_RATING_LINES_SQL = f"WITH {PARSED_LINES}\nSELECT line_id, userid, movieid, rating FROM loaded"

RATING_LINE_REJECTS_SQL = f"WITH {PARSED_LINES}\nSELECT line_id, line FROM parsed WHERE NOT loads"

RATING_EXTENT_SQL = f"""WITH {PARSED_LINES}
SELECT MIN(rating) AS lo, MAX(rating) AS hi, COUNT(*) AS n FROM loaded"""

RATING_POSITIONS_SQL = f"WITH {PARSED_LINES}\nSELECT line_id, position FROM kept"

RATING_SLICE_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, position, userid, movieid, rating FROM kept WHERE position >= 100 AND position < 150"""

RANGE_FRAGMENTS_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, userid, movieid, rating, range_fragment AS fragment FROM layouts"""

BLOCK_FRAGMENTS_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, userid, movieid, rating, block_fragment AS fragment FROM layouts"""

ROUND_ROBIN_FRAGMENTS_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, userid, movieid, rating, rr_fragment AS fragment FROM layouts"""

RANGE_APPEND_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, range_fragment AS fragment FROM layouts"""

ROUND_ROBIN_APPEND_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, rr_fragment AS fragment FROM layouts"""

RANGE_FRAGMENTS_OBSERVED_SQL = f"""WITH {PARSED_LINES},
ext AS (SELECT MIN(rating) AS lo, MAX(rating) AS hi FROM loaded)
SELECT line_id, userid, movieid, rating,
  CAST(CASE WHEN hi = lo THEN 0
       WHEN rating <= lo + 1 * (hi - lo) / 5 THEN 0
       WHEN rating <= lo + 2 * (hi - lo) / 5 THEN 1
       WHEN rating <= lo + 3 * (hi - lo) / 5 THEN 2
       WHEN rating <= lo + 4 * (hi - lo) / 5 THEN 3 ELSE 4 END AS INTEGER) AS fragment
FROM loaded, ext"""

_FRAGS = "(SELECT CAST(range AS INTEGER) AS fragment FROM range(5))"

FRAGMENT_SIZES_SQL = f"""WITH {PARSED_LINES}
SELECT 'range' AS layout, f.fragment, CAST(COUNT(l.line_id) AS BIGINT) AS "rows"
FROM {_FRAGS} f LEFT JOIN layouts l ON l.range_fragment = f.fragment GROUP BY f.fragment
UNION ALL
SELECT 'block', f.fragment, CAST(COUNT(l.line_id) AS BIGINT)
FROM {_FRAGS} f LEFT JOIN layouts l ON l.block_fragment = f.fragment GROUP BY f.fragment
UNION ALL
SELECT 'roundrobin', f.fragment, CAST(COUNT(l.line_id) AS BIGINT)
FROM {_FRAGS} f LEFT JOIN layouts l ON l.rr_fragment = f.fragment GROUP BY f.fragment"""

RATINGS_FRAGMENTATION_SQL = f"""WITH {PARSED_LINES}
SELECT 'range' AS layout, f.fragment, CAST(COUNT(l.line_id) AS BIGINT) AS "rows"
FROM {_FRAGS} f LEFT JOIN layouts l ON l.range_fragment = f.fragment GROUP BY f.fragment
UNION ALL
SELECT 'roundrobin', f.fragment, CAST(COUNT(l.line_id) AS BIGINT)
FROM {_FRAGS} f LEFT JOIN layouts l ON l.rr_fragment = f.fragment GROUP BY f.fragment"""

RECONSTRUCT_FRAGMENTS_SQL = f"""WITH {PARSED_LINES}
SELECT userid, movieid, rating FROM kept"""

AUDIT_FRAGMENTS_SQL = f"""WITH {PARSED_LINES}
SELECT layout, 5 AS fragments, CAST(COUNT(*) AS BIGINT) AS "rows", CAST(0 AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS extra, CAST(0 AS BIGINT) AS misrouted
FROM kept, (VALUES ('range'), ('block'), ('roundrobin')) v(layout) GROUP BY layout"""


def _pair_query(condition: str) -> str:
    return f"""
pairs AS (
  SELECT a.userid, a.movieid, a.rating, a.range_fragment, b.block_fragment
  FROM layouts a
  JOIN (SELECT DISTINCT userid, movieid, rating, block_fragment FROM layouts) b
    ON a.userid = b.userid AND a.movieid = b.movieid AND a.rating = b.rating
  WHERE {condition}
)
SELECT unnest(['rangeratingspart' || range_fragment, 'roundrobinratingspart' || block_fragment])
       AS label, userid, movieid, rating
FROM pairs"""


FRAGMENT_RANGE_QUERY_SQL = f"WITH {PARSED_LINES}, {_pair_query('a.rating BETWEEN 1.5 AND 3.5')}"

FRAGMENT_POINT_QUERY_SQL = f"WITH {PARSED_LINES}, {_pair_query('a.rating = 4.5')}"

FRAGMENT_QUERIES_RUN_SQL = f"""WITH {PARSED_LINES},
rq AS ({_pair_query('a.rating BETWEEN 1.5 AND 3.5').replace('pairs AS (', 'SELECT * FROM (WITH pairs AS (', 1)})),
pq AS ({_pair_query('a.rating = 4.5').replace('pairs AS (', 'SELECT * FROM (WITH pairs AS (', 1)}))
SELECT 'range' AS query, label, userid, movieid, rating FROM rq
UNION ALL
SELECT 'point', label, userid, movieid, rating FROM pq"""

STREAM_RATING_FRAGMENTS_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, range_fragment, rr_fragment AS roundrobin_fragment FROM layouts"""
