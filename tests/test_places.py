"""Business search jobs against the reference SQL and hand-built documents."""

from __future__ import annotations

import csv
import glob
import json
import os

import pytest

from tessera.functions.geo import haversine_miles, legacy_distance_miles
from tessera.operators import places as pl
from tessera.plans import places as plans
from tessera.plans import places_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    ("business_city_search", sql.BUSINESS_CITY_SEARCH_SQL),
    ("businesses_with_categories", sql.BUSINESSES_WITH_CATEGORIES_SQL),
    ("business_distances", sql.BUSINESS_DISTANCES_SQL),
    ("business_distances_legacy", sql.BUSINESS_DISTANCES_LEGACY_SQL),
    ("business_location_search", sql.BUSINESS_LOCATION_SEARCH_SQL),
    ("businesses_near_any", sql.BUSINESSES_NEAR_ANY_SQL),
    ("business_export", sql.BUSINESS_EXPORT_SQL),
]


@pytest.mark.parametrize("name,statement", CASES)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, statement):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, data), data, statement)


def test_distance_examples(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(
        haversine_miles(F.lit(33.0), F.lit(-112.0), F.lit(33.0), F.lit(-111.0)).alias("h"),
        legacy_distance_miles(F.lit(33.0), F.lit(-112.0), F.lit(33.0), F.lit(-111.0)).alias("l"),
        haversine_miles(F.lit(10.0), F.lit(20.0), F.lit(10.0), F.lit(20.0)).alias("zero"),
        haversine_miles(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)).alias("anti")).first()
    assert row.h == pytest.approx(57.949893, abs=1e-6)
    assert row.l == pytest.approx(69.097585, abs=1e-6)
    assert row.zero == 0.0
    assert row.anti == pytest.approx(3959 * 3.141592653589793, rel=1e-12)


SCHEMA = ("business_id string, name string, full_address string, city string, state string, "
          "categories array<string>, latitude double, longitude double, stars double, "
          "review_count int")


def _docs(spark):
    return spark.createDataFrame([
        ("a", "A", "1 Main", "Calvera", "QA", ["Pizza", "Restaurants"], 38.0, -100.0, 4.0, 1),
        ("b", "B", None, " Calvera", "QA", ["pizza", "Restaurants"], 38.1, -100.0, 3.0, 2),
        ("c", "C", "3 Main", "calvera", "QA", [], 38.0, -100.1, 2.0, 3),
        ("d", "D", "4 Main", None, "QA", None, None, None, 1.0, 4),
        ("e", "E", "5 Main", "Calvera", "QA", ["Restaurants", "Pizza", "Pizza"], 0.0, 0.0, 5.0, 5),
    ], SCHEMA)


def test_categories_and_radius(spark):
    docs = _docs(spark)
    assert sorted(r.name for r in pl.businesses_with_categories(docs, ["Restaurants", "Pizza"])
                  .collect()) == ["A", "E"]
    assert len(pl.businesses_with_categories(docs, []).collect()) == 5
    near = sorted(r.name for r in pl.businesses_near(docs, ["Restaurants", "Pizza"], 38.0,
                                                     -100.0, 50).collect())
    assert near == ["A"]
    anyc = sorted(r.name for r in pl.businesses_near(docs, ["Restaurants"], 38.0, -100.0, 50,
                                                     match="any").collect())
    assert anyc == ["A", "B"]
    assert pl.businesses_near(docs, [], 38.0, -100.0, 50, match="any").count() == 0


def test_city_search_writes_dollar_lines(spark, out_dir):
    path = os.path.join(out_dir, "city")
    plans.search_city(spark, _docs(spark), "Calvera", path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["A$1 Main$Calvera$QA", "E$5 Main$Calvera$QA"]


def test_export_round_trip(spark, out_dir):
    path = os.path.join(out_dir, "data.csv")
    plans.export_businesses(spark, _docs(spark), path, single_file=True)
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["business_id", "name", "full_address", "city", "state", "categories",
                       "latitude", "longitude", "stars", "review_count"]
    by_id = {r[0]: r for r in rows[1:]}
    assert json.loads(by_id["a"][5]) == ["Pizza", "Restaurants"]
    assert by_id["c"][5] == "[]"
    assert by_id["d"][5] == "" and by_id["b"][2] == ""


def test_parallel_export_reads_back_whole(spark, out_dir):
    path = os.path.join(out_dir, "parts")
    docs = _docs(spark).repartition(3)
    plans.export_businesses(spark, docs, path)
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert back.count() == 5 and back.columns[0] == "business_id"
