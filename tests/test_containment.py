"""Tests for the point-in-polygon join against a brute-force, exact-arithmetic reference."""

import json
import math
import random
import re
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.operators.containment import join_points_to_areas
from fieldlake.plans.forest_alerts import (
    forest_alert_daily_tracking,
    forest_alerts_load,
)
from tests.support import write_landing_tables

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]


def holds(rings, x, y):
    inside_ring = []
    for ring in rings:
        crossings = 0
        for (x1, y1), (x2, y2) in pairwise(ring):
            in_edge_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(
                y1, y2
            )
            if in_edge_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
                return True
            crossings += (y1 > y) != (y2 > y) and x < x1 + Fraction(
                (y - y1) * (x2 - x1), y2 - y1
            )
        inside_ring.append(crossings % 2)
    return inside_ring[0] and not any(inside_ring[1:])


def make_areas_df(spark, geometries):
    rows = [
        (i, geometry_type, text) for i, (geometry_type, text) in enumerate(geometries)
    ]
    polygons = geo.polygons(F.col("kind"), json_nodes.parse("text")).alias("polygons")
    return spark.createDataFrame(rows, "area int, kind string, text string").select(
        "area", polygons
    )


def points(spark, coordinates):
    rows = [(i, float(lon), float(lat)) for i, (lon, lat) in enumerate(coordinates)]
    return spark.createDataFrame(rows, "point int, lon double, lat double")


def test_join_matches_brute_force_for_holes_boundaries_and_self_intersections(spark):
    rng = random.Random(1)

    def make_random_polygon():
        x = rng.randint(-20, 20)
        y = rng.randint(-20, 20)
        max_offset = rng.choice([0, 1, 3, 9, 300])
        rings = [
            [
                [
                    x + rng.randint(-max_offset, max_offset),
                    y + rng.randint(-max_offset, max_offset),
                ]
                for _ in range(vertex_count)
            ]
            for vertex_count in rng.choices(range(3, 9), k=rng.randint(1, 3))
        ]
        return [[*ring, ring[0]] for ring in rings]

    multipolygons = [
        [make_random_polygon() for _ in range(rng.randint(1, 2))] for _ in range(60)
    ]
    grid = [(x, y) for x in range(-22, 23) for y in range(-22, 23)]
    geometries = [
        ("MultiPolygon", json.dumps(multipolygon)) for multipolygon in multipolygons
    ]
    joined_df = join_points_to_areas(
        points(spark, grid), make_areas_df(spark, geometries)
    )
    assert sorted(joined_df.collect()) == [
        (point_id, area_id)
        for point_id, coords in enumerate(grid)
        for area_id, multipolygon in enumerate(multipolygons)
        if any(holds(rings, *coords) for rings in multipolygon)
    ]
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan)


def test_join_handles_extreme_polygon_sizes_and_vertex_counts(spark):
    angles = [2 * math.pi * i / 50_000 for i in (*range(50_000), 0)]
    circle = [[math.cos(angle), math.sin(angle), 7] for angle in angles]
    scaled_squares = [
        [[(x - 2) * scale, (y - 2) * scale] for x, y in SQUARE]
        for scale in (1e-9, 1e150)
    ]
    geometries = [("Polygon", json.dumps([ring])) for ring in (circle, *scaled_squares)]
    joined_df = join_points_to_areas(
        points(spark, [(0, 0), (0.707, -0.707), (0.708, 0.708), (1e300, 0)]),
        make_areas_df(spark, geometries),
    )
    assert sorted(joined_df.collect()) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 2),
        (2, 2),
    ]
    assert (
        join_points_to_areas(
            points(spark, [(0, 0)]), make_areas_df(spark, [])
        ).collect()
        == []
    )


def test_malformed_geometries_parse_to_null(spark):
    def make_polygon_with_vertex(vertex):
        return [SQUARE, [[0, 0], vertex, [1, 1], [0, 0]]]

    malformed = [
        SQUARE,
        [[SQUARE]],
        [SQUARE[:-1]],
        [SQUARE, SQUARE[::2]],
        [SQUARE, None],
        [SQUARE, 1],
    ]
    malformed += [
        *map(
            make_polygon_with_vertex, [["1", 0], [1], [1, None], [True, 0], None, 1, {}]
        ),
        None,
        "[]",
    ]
    json_texts = [*map(json.dumps, malformed), json.dumps([SQUARE])[:-1], None]
    geometries = [("Polygon", text) for text in json_texts] + [
        ("polygon", json.dumps([SQUARE]))
    ]
    geometries += [
        ("MultiPolygon", json.dumps(coords))
        for coords in ([SQUARE], [[SQUARE], [SQUARE[1:]]])
    ]
    assert (
        make_areas_df(spark, geometries).filter("polygons IS NOT NULL").collect() == []
    )


def test_by_outline_filters_forest_alerts_to_their_area_polygon(spark, tmp_path):
    concave_ring = [[0, 0], [8, 0], [8, 8], [4, 3], [0, 8], [0, 0]]
    polygon_with_hole = [
        [[2 * x, 2 * y] for x, y in SQUARE],
        [[x + 1, y + 1] for x, y in SQUARE],
    ]
    # Area 3 has an unclosed ring, so its bounding box is used; area 4 has no geometry.
    rings_by_dataset = {
        1: [concave_ring],
        2: polygon_with_hole,
        3: [SQUARE[:3]],
        4: None,
    }
    datasets = [
        {"dataset_id": dataset_id, "source_kind": "forest", "source_key": "clearings"}
        | {
            "table_name": f"area_{dataset_id}",
            "definition_json": json.dumps({"bounding_box": rings}),
        }
        for dataset_id, rings in rings_by_dataset.items()
    ]
    pixels = [
        (dataset_id, x, y)
        for dataset_id in rings_by_dataset
        for x in range(-1, 10)
        for y in range(-1, 10)
    ]
    alerts = [
        {
            "seq": seq,
            "dataset_id": dataset_id,
            "longitude": x,
            "latitude": y,
            "alert_date": "2025-06-01",
        }
        for seq, (dataset_id, x, y) in enumerate(
            [*pixels, *pixels, (1, None, 1), (1, math.nan, 1)]
        )
    ]
    source = write_landing_tables(
        tmp_path / "in", datasets=datasets, forest_alerts=alerts
    )
    outlines = {1: [concave_ring], 2: polygon_with_hole, 3: [SQUARE]}
    expected = [
        (dataset_id, x, y)
        for dataset_id, x, y in pixels
        if dataset_id in outlines and holds(outlines[dataset_id], x, y)
    ]

    loaded_df = forest_alerts_load(spark, source, by_outline=True)
    assert (
        sorted(loaded_df.select("dataset_id", "longitude", "latitude").collect())
        == expected
    )
    daily_df = forest_alert_daily_tracking(spark, source, by_outline=True).filter(
        "total_alerts > 0"
    )
    assert dict(daily_df.select("dataset_id", "total_alerts").collect()) == {
        dataset_id: sum(pixel[0] == dataset_id for pixel in expected)
        for dataset_id in outlines
    }
