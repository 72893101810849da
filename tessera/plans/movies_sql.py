"""Reference SQL (DuckDB dialect) for the movie-schema jobs, used by the tests.

Each statement is the plain relational form over the stored tables: joins on the
raw ratings rows, ``GROUP BY`` and ``HAVING``.
"""

USER_RATINGS_SQL = "SELECT movieid, rating FROM ratings WHERE userid = 42"

MOVIES_IN_GENRE_SQL = """
SELECT movieid, title FROM movies m
WHERE EXISTS (SELECT 1 FROM hasagenre h JOIN genres g ON h.genreid = g.genreid
              WHERE h.movieid = m.movieid AND g.name = 'Comedy')
"""

GENRE_MOVIE_COUNTS_SQL = """
WITH known AS (SELECT genreid, COUNT(*) AS links FROM hasagenre WHERE movieid IN (FROM movies SELECT movieid) GROUP BY ALL)
SELECT name, SUM(links)::BIGINT AS moviecount FROM known JOIN genres USING (genreid) GROUP BY name
"""

# Ratings summed up per film, and the genre names of known films, one row for each link.
RATED_AND_LINKED = """
WITH rated AS (SELECT movieid, SUM(rating)::DOUBLE AS total, COUNT(rating) AS votes FROM ratings GROUP BY movieid),
linked AS (SELECT movieid, name FROM hasagenre JOIN genres USING (genreid) SEMI JOIN movies USING (movieid))
"""

GENRE_AVG_RATINGS_SQL = RATED_AND_LINKED + """
SELECT name, SUM(total) / NULLIF(SUM(votes), 0) AS rating FROM linked JOIN rated USING (movieid) GROUP BY name
"""

FREQUENTLY_RATED_TITLES_SQL = RATED_AND_LINKED + """
SELECT * FROM (SELECT title, SUM(votes)::BIGINT AS countofratings FROM rated JOIN movies USING (movieid) GROUP BY title)
WHERE countofratings > 9
"""

TITLE_AVG_RATINGS_SQL = RATED_AND_LINKED + """
SELECT title, SUM(total) / NULLIF(SUM(votes), 0) AS average FROM rated JOIN movies USING (movieid) GROUP BY title
"""

AVG_RATING_IN_GENRE_SQL = RATED_AND_LINKED + """
SELECT SUM(total) / NULLIF(SUM(votes), 0) AS average FROM rated JOIN linked USING (movieid) WHERE name = 'Comedy'
"""

AVG_RATING_IN_ALL_GENRES_SQL = RATED_AND_LINKED + """,
links AS (SELECT movieid, COUNT_IF(name IN ('Comedy', 'Romance')) AS wanted FROM linked GROUP BY movieid)
SELECT SUM(total) / NULLIF(SUM(votes), 0) AS average FROM rated JOIN links USING (movieid) WHERE wanted = 2
"""

AVG_RATING_EXCLUDING_GENRE_SQL = RATED_AND_LINKED + """,
links AS (
  SELECT movieid, SUM((name = 'Romance')::INT) AS wanted, SUM((name = 'Comedy')::INT) AS unwanted
  FROM linked GROUP BY movieid)
SELECT SUM(total) / NULLIF(SUM(votes), 0) AS average FROM rated JOIN links USING (movieid)
WHERE wanted = 1 AND unwanted = 0
"""

GENRE_PAIR_AVG_RATINGS_SQL = """
WITH member AS (
  SELECT DISTINCT m.movieid, g.name
  FROM movies m JOIN hasagenre h ON m.movieid = h.movieid JOIN genres g ON h.genreid = g.genreid
),
pairs AS (
  SELECT a.name AS genre_a, b.name AS genre_b, a.movieid
  FROM member a JOIN member b ON a.movieid = b.movieid AND a.name < b.name
)
SELECT genre_a, genre_b, COUNT(DISTINCT p.movieid) AS movies,
  COUNT(r.rating) AS ratings_count, AVG(r.rating)::DOUBLE AS average
FROM pairs p LEFT JOIN ratings r ON r.movieid = p.movieid
GROUP BY genre_a, genre_b
"""

LATEST_RATINGS_SQL = """
SELECT userid, movieid, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid
                               ORDER BY "timestamp" DESC, rating DESC NULLS LAST) AS k
  FROM ratings WHERE movieid IS NOT NULL) WHERE k = 1
"""

KEY_VIOLATIONS_SQL = """
SELECT 'users' AS table_name, COALESCE(CAST(userid AS VARCHAR), 'NULL') AS key_text, COUNT(*) AS "rows"
FROM users GROUP BY userid HAVING COUNT(*) > 1 OR userid IS NULL
UNION ALL
SELECT 'movies', COALESCE(CAST(movieid AS VARCHAR), 'NULL'), COUNT(*)
FROM movies GROUP BY movieid HAVING COUNT(*) > 1 OR movieid IS NULL
UNION ALL
SELECT 'taginfo', COALESCE(CAST(tagid AS VARCHAR), 'NULL'), COUNT(*)
FROM taginfo GROUP BY tagid HAVING COUNT(*) > 1 OR tagid IS NULL
UNION ALL
SELECT 'genres', COALESCE(CAST(genreid AS VARCHAR), 'NULL'), COUNT(*)
FROM genres GROUP BY genreid HAVING COUNT(*) > 1 OR genreid IS NULL
UNION ALL
SELECT 'ratings', COALESCE(CAST(userid AS VARCHAR), 'NULL') || ',' || COALESCE(CAST(movieid AS VARCHAR), 'NULL'),
       COUNT(*)
FROM ratings GROUP BY userid, movieid HAVING COUNT(*) > 1 OR userid IS NULL OR movieid IS NULL
"""

_ORPHANS = [
    ("ratings", "userid", "users", "userid"),
    ("ratings", "movieid", "movies", "movieid"),
    ("tags", "userid", "users", "userid"),
    ("tags", "movieid", "movies", "movieid"),
    ("tags", "tagid", "taginfo", "tagid"),
    ("hasagenre", "movieid", "movies", "movieid"),
    ("hasagenre", "genreid", "genres", "genreid"),
]

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, "
    f"COUNT(*) AS \"rows\" FROM {t} WHERE {c} IS NOT NULL "
    f"AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {c}"
    for t, c, p, pc in _ORPHANS)

CHECK_VIOLATIONS_SQL = """
SELECT userid, movieid, rating, "timestamp" FROM ratings
WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)
"""

_PK = [("users", "userid"), ("movies", "movieid"), ("taginfo", "tagid"),
       ("genres", "genreid"), ("ratings", "userid, movieid")]

VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'primary_key' AS rule, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations "
     f"FROM (SELECT COUNT(*) AS n, bool_or({' OR '.join(k + ' IS NULL' for k in ks.split(', '))}) AS nul "
     f"FROM {t} GROUP BY {ks}) WHERE n > 1 OR nul" for t, ks in _PK]
    + [f"SELECT '{t}', 'foreign_key:{c}', CAST(COUNT(*) AS BIGINT) FROM {t} WHERE {c} IS NOT NULL "
       f"AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)" for t, c, p, pc in _ORPHANS]
    + ["SELECT 'ratings', 'check:rating', CAST(COUNT(*) AS BIGINT) FROM ratings "
       "WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)"])

# Rows per table breaking at least one of its constraints, each row counted once.
MOVIE_TABLES_LOAD_SQL = """
WITH
users_bad AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE userid IS NULL OR userid IN
    (SELECT userid FROM users GROUP BY userid HAVING COUNT(*) > 1)) AS bad FROM users),
movies_bad AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE movieid IS NULL OR movieid IN
    (SELECT movieid FROM movies GROUP BY movieid HAVING COUNT(*) > 1)) AS bad FROM movies),
taginfo_bad AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE tagid IS NULL OR tagid IN
    (SELECT tagid FROM taginfo GROUP BY tagid HAVING COUNT(*) > 1)) AS bad FROM taginfo),
genres_bad AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE genreid IS NULL OR genreid IN
    (SELECT genreid FROM genres GROUP BY genreid HAVING COUNT(*) > 1)) AS bad FROM genres),
rkeys AS (SELECT userid, movieid FROM ratings GROUP BY userid, movieid HAVING COUNT(*) > 1),
ratings_bad AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE
      r.userid IS NULL OR r.movieid IS NULL
      OR EXISTS (SELECT 1 FROM rkeys k WHERE k.userid = r.userid AND k.movieid = r.movieid)
      OR (r.userid NOT IN (SELECT userid FROM users WHERE userid IS NOT NULL))
      OR (r.movieid IS NOT NULL AND r.movieid NOT IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL))
      OR (r.rating IS NOT NULL AND (r.rating < 0 OR r.rating > 5))) AS bad
  FROM ratings r),
tags_bad AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE
      (userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users WHERE userid IS NOT NULL))
      OR (movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL))
      OR (tagid IS NOT NULL AND tagid NOT IN (SELECT tagid FROM taginfo WHERE tagid IS NOT NULL))) AS bad
  FROM tags),
hasagenre_bad AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE
      (movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL))
      OR (genreid IS NOT NULL AND genreid NOT IN (SELECT genreid FROM genres WHERE genreid IS NOT NULL))) AS bad
  FROM hasagenre)
SELECT 'users' AS table_name, n AS rows_read, bad AS violations, bad = 0 AS loaded FROM users_bad
UNION ALL SELECT 'movies', n, bad, bad = 0 FROM movies_bad
UNION ALL SELECT 'genres', n, bad, bad = 0 FROM genres_bad
UNION ALL SELECT 'taginfo', n, bad, bad = 0 FROM taginfo_bad
UNION ALL SELECT 'ratings', n, bad, bad = 0 FROM ratings_bad
UNION ALL SELECT 'tags', n, bad, bad = 0 FROM tags_bad
UNION ALL SELECT 'hasagenre', n, bad, bad = 0 FROM hasagenre_bad
"""

MOVIE_TAG_PROFILES_SQL = """
WITH texts AS (
  SELECT DISTINCT tagid, lower(trim(content, ' ')) AS tag FROM taginfo WHERE trim(content, ' ') <> ''
),
given AS (
  SELECT movieid, tag, COUNT(DISTINCT userid) AS users FROM tags JOIN texts USING (tagid) GROUP BY ALL
),
scored AS (
  SELECT *, round(users * ln((SELECT COUNT(DISTINCT movieid) FROM given) / COUNT(*) OVER (PARTITION BY tag)), 9) AS score
  FROM given
)
SELECT movieid, CAST(row_number() OVER (PARTITION BY movieid ORDER BY score DESC, tag) AS INTEGER) AS rank,
       tag, users, score
FROM scored QUALIFY rank <= 5
"""

SIMILAR_MOVIES_SQL = """
WITH ranked AS (
  SELECT userid, movieid, rating,
    ROW_NUMBER() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC, rating DESC NULLS LAST) AS nth
  FROM ratings WHERE movieid IS NOT NULL),
liked AS (SELECT userid, movieid FROM ranked WHERE nth = 1 AND rating BETWEEN 4 AND 5),
fans AS (SELECT movieid, COUNT(*) AS n FROM liked GROUP BY movieid),
pairs AS (
  SELECT a.movieid, b.movieid AS similar_movieid, COUNT(*) AS common_users
  FROM liked a JOIN liked b USING (userid) WHERE a.movieid <> b.movieid GROUP BY ALL HAVING COUNT(*) >= 2),
scored AS (
  SELECT p.*, common_users / (a.n + b.n - common_users) AS similarity
  FROM pairs p JOIN fans a USING (movieid) JOIN fans b ON b.movieid = p.similar_movieid)
SELECT movieid, (ROW_NUMBER() OVER (PARTITION BY movieid ORDER BY similarity DESC, similar_movieid))::INT AS rank,
  similar_movieid, common_users, similarity
FROM scored QUALIFY rank <= 10
"""

RATING_WHEN_TAGGED_SQL = """
WITH given AS (
  SELECT userid, movieid, timestamp, MAX(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY ALL),
tagged AS (SELECT DISTINCT userid, movieid, tagid, timestamp FROM tags)
SELECT t.userid, t.movieid, t.tagid, t.timestamp AS tagged_at, g.rating, g.timestamp AS rated_at
FROM tagged t ASOF LEFT JOIN given g ON t.userid = g.userid AND t.movieid = g.movieid AND t.timestamp >= g.timestamp
"""
