"""Neighbour means against all pairs, on made-up points at poles, the date line and one crowded spot."""

from __future__ import annotations

import math
import random

import pytest

from tillage.operators.neighbours import neighbour_means
from test_plans import plan_text


def distance(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in point) for point in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def points():
    rng = random.Random(11)
    spots = [(34.0, -118.0), (89.98, 10.0), (-89.99, -170.0), (0.0, 179.99), (0.0, -179.99), (60.0, 25.0)]
    rows = [(a + rng.uniform(-0.15, 0.15) * (abs(a) < 89), b + rng.uniform(-0.2, 0.2) * (abs(b) < 179.9)) for a, b in spots * 40]
    rows += [(34.0, -118.0)] * 200 + [(10.0, 10.0)]
    return [(i, *row, float(rng.randint(1, 500))) for i, row in enumerate(rows)]


def test_equals_all_pairs(spark, points):
    df = spark.createDataFrame(points, "id long, latitude double, longitude double, price double")
    got = {r["id"]: (r["neighbours"], r["neighbour_value"]) for r in neighbour_means(df, "price", 10.0).collect()}
    assert len(got) == len(points)
    for i, *spot, _ in points:
        near = [p[3] for p in points if p[0] != i and distance(spot, p[1:3]) <= 10]
        assert got[i] == (len(near), pytest.approx(sum(near) / len(near)) if near else None)
    assert sum(n for n, _ in got.values()) % 2 == 0


def test_joins_on_cells_without_a_cross_join(spark, points):
    df = spark.createDataFrame(points, "id long, latitude double, longitude double, price double")
    text = plan_text(neighbour_means(df, "price", 10.0))
    assert "CartesianProduct" not in text and "NestedLoop" not in text
    assert neighbour_means(df.limit(0), "price", 10.0).count() == 0


def test_sends_no_side_of_a_join_whole(spark, points):
    df = spark.createDataFrame(points, "id long, latitude double, longitude double, price double")
    text = plan_text(neighbour_means(df, "price", 10.0))
    assert "SortMergeJoin" in text and "Broadcast" not in text
