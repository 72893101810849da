"""Reference SQL (DuckDB dialect) for the business search jobs."""

_HAVERSINE = """2 * 3959 * atan2(sqrt(least(greatest(
  pow(sin(radians(latitude - 38.0) / 2), 2)
  + cos(radians(38.0)) * cos(radians(latitude)) * pow(sin(radians(longitude + 100.0) / 2), 2), 0), 1)),
  sqrt(1 - least(greatest(
  pow(sin(radians(latitude - 38.0) / 2), 2)
  + cos(radians(38.0)) * cos(radians(latitude)) * pow(sin(radians(longitude + 100.0) / 2), 2), 0), 1)))"""

_LEGACY = """2 * 3959 * atan2(sqrt(least(
  pow(sin(radians(latitude - 38.0) / 2), 2)
  + pow(cos(radians(latitude - 38.0) / 2), 2) * pow(sin(radians(longitude + 100.0) / 2), 2), 1)),
  sqrt(1 - least(
  pow(sin(radians(latitude - 38.0) / 2), 2)
  + pow(cos(radians(latitude - 38.0) / 2), 2) * pow(sin(radians(longitude + 100.0) / 2), 2), 1)))"""

BUSINESS_CITY_SEARCH_SQL = """
SELECT name, full_address, city, state FROM businesses WHERE city = 'Calvera'
"""

BUSINESSES_WITH_CATEGORIES_SQL = """
SELECT business_id, name FROM businesses
WHERE list_contains(COALESCE(categories, []), 'Restaurants')
  AND list_contains(COALESCE(categories, []), 'Pizza')
"""

BUSINESS_DISTANCES_SQL = f"""
SELECT business_id, name, {_HAVERSINE} AS distance_miles
FROM businesses WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

BUSINESS_DISTANCES_LEGACY_SQL = f"""
SELECT business_id, name, {_LEGACY} AS distance_miles
FROM businesses WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

BUSINESS_LOCATION_SEARCH_SQL = f"""
SELECT name FROM businesses
WHERE list_contains(COALESCE(categories, []), 'Restaurants')
  AND list_contains(COALESCE(categories, []), 'Pizza')
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND {_HAVERSINE} <= 600
"""

BUSINESSES_NEAR_ANY_SQL = f"""
SELECT name FROM businesses
WHERE (list_contains(COALESCE(categories, []), 'Restaurants')
       OR list_contains(COALESCE(categories, []), 'Pizza'))
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND {_HAVERSINE} <= 600
"""

BUSINESS_EXPORT_SQL = """
SELECT business_id, name, full_address, city, state, CAST(to_json(categories) AS VARCHAR) AS categories,
       latitude, longitude, stars, review_count
FROM businesses
"""

UNBEATEN_BUSINESSES_SQL = f"""
WITH known AS (
  SELECT DISTINCT business_id, {_HAVERSINE} AS distance_miles, stars, review_count, categories
  FROM businesses WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
offered AS (
  SELECT DISTINCT UNNEST(categories) AS category, business_id, distance_miles, stars, review_count FROM known)
SELECT a.* FROM offered a
WHERE category IS NOT NULL AND NOT EXISTS (
  FROM offered b WHERE b.category = a.category
    AND b.distance_miles <= a.distance_miles AND b.stars >= a.stars AND b.review_count >= a.review_count
    AND (b.distance_miles < a.distance_miles OR b.stars > a.stars OR b.review_count > a.review_count))
"""
