"""Test the generic operators with block, tile and slice sizes small enough to hit boundaries."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.operators import proximity
from fieldlake.operators.changes import has_changed_cells
from fieldlake.operators.column_names import map_new_keys
from fieldlake.operators.ordered import with_offset, with_previous
from fieldlake.operators.patches import find_patches
from fieldlake.operators.proximity import summarize_nearby
from tests.models.alerts import flood_fill
from tests.support import assert_same_rows

TEST_DATE = date(2025, 1, 1)


@pytest.fixture
def small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_previous_values_and_offsets_carry_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), seq, rng.choice([None, "x", "y"]), rng.randrange(4))
        for seq in sorted(rng.sample(range(-200, 200), 150))
    ]
    df = spark.createDataFrame(rows, "key string, seq bigint, value string, size int")
    last_values = {}
    running_totals = Counter()
    expected_previous = []
    expected_offsets = []
    for row in rows:
        expected_previous.append((*row, last_values.get(row[0])))
        expected_offsets.append((*row, running_totals[row[0]]))
        last_values[row[0]] = row[2]
        running_totals[row[0]] += row[3]
    assert_same_rows(
        with_previous(df, ["key"], "seq", "value", block_bits=3).collect(),
        expected_previous,
    )
    assert_same_rows(
        with_offset(df, ["key"], "seq", "size", block_bits=3).collect(),
        expected_offsets,
    )


@pytest.mark.usefixtures("small_arrow_batches")
def test_patches_span_tiles_and_blocks_of_every_size(spark):
    rng = random.Random(2)
    corners = [0, 1 << 10, 1 << 14, -(1 << 18)]
    random_pixels = [
        (area, corner + rng.randrange(-12, 12), corner + rng.randrange(-12, 12))
        for area, corner, _ in itertools.product((1, 2), corners, range(230))
    ]
    # Two long parallel lines connected only at the far end, and a diagonal that crosses tiles at
    # their corners.
    u_shape = [(3, x, y) for x in range(-1500, 17000) for y in (5, 7)] + [(3, 17000, 6)]
    diagonal = [(4, step, -1 - step) for step in range(-2100, 2100)]
    extremes = [(5, -1_800_000, -900_000), (5, 1_800_000, 900_000)]
    pixels = random_pixels + u_shape + diagonal + extremes
    rows = [(*pixel, TEST_DATE + timedelta(rng.randrange(99))) for pixel in pixels]
    df = spark.createDataFrame(rows, "area bigint, x bigint, y bigint, day date")
    assert_same_rows(find_patches(df).collect(), flood_fill(rows))


def test_finds_nearby_events_in_dense_clusters_at_pole_and_across_antimeridian(spark):
    rng = random.Random(3)

    def random_points(count):
        coords = [
            (rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01)) for _ in range(count)
        ]
        coords += [
            (rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(count)
        ]
        coords += [
            (rng.choice([-1, 1]) * rng.uniform(179.99, 180), 60.0) for _ in range(count)
        ]
        return [(*coord, TEST_DATE + timedelta(rng.randrange(70))) for coord in coords]

    def haversine_metres(point_a, point_b):
        lon_a, lat_a, lon_b, lat_b = map(math.radians, (*point_a[:2], *point_b[:2]))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6371000
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        )

    visits = random_points(60)
    events = random_points(150)
    expected = []
    for visit in visits:
        if nearby := [
            event
            for event in events
            if 0 <= (visit[2] - event[2]).days <= 30
            and haversine_metres(visit, event) <= 500
        ]:
            min_distance = min(haversine_metres(visit, event) for event in nearby)
            expected.append(
                (*visit, len(nearby), min_distance, max(event[2] for event in nearby))
            )
    dfs = [
        spark.createDataFrame(rows * 2, "lon double, lat double, day date")
        for rows in (visits, events)
    ]
    assert_same_rows(
        summarize_nearby(*dfs, 500, 30, rows_per_slice=4).collect(), expected
    )


def test_join_fan_out_is_at_most_eight_rows_per_visit(spark, monkeypatch):
    rng, probe_counts = random.Random(5), []
    rows = [
        (rng.uniform(-180, 180), rng.uniform(-90, 90), TEST_DATE) for _ in range(200)
    ]
    points_df = spark.createDataFrame(rows, "lon double, lat double, day date")
    original_join = proximity._sliced_join

    def spy_join(probe_df, *args):
        probe_counts.append(probe_df.count())
        return original_join(probe_df, *args)

    monkeypatch.setattr(proximity, "_sliced_join", spy_join)
    assert summarize_nearby(points_df, points_df, 500, 30).count() == len(rows)
    assert probe_counts[0] <= 8 * len(rows)


def test_incomplete_points_never_match_and_out_of_range_coordinates_wrap(spark):
    incomplete = [
        (None, 1.0, TEST_DATE),
        (1.0, None, TEST_DATE),
        (1.0, 1.0, None),
        (math.nan, 1.0, TEST_DATE),
    ]
    visits = [
        (370.0, 5.0, TEST_DATE),
        (20.0, 100.0, TEST_DATE),
        (0.0, -90.0, TEST_DATE),
    ]
    events = [
        (10.0, 5.0, TEST_DATE),
        (-160.0, 80.001, TEST_DATE),
        (77.0, -90.0, TEST_DATE),
    ]
    dfs = [
        spark.createDataFrame(
            (rows + incomplete) * 2, "lon double, lat double, day date"
        )
        for rows in (visits, events)
    ]
    actual = summarize_nearby(*dfs, 500, 30).collect()
    assert sorted(row[:4] for row in actual) == sorted((*visit, 1) for visit in visits)
    assert summarize_nearby(dfs[0], dfs[1].limit(0), 500, 30).isEmpty()


def test_20k_colliding_keys_are_suffixed_in_record_order(spark):
    keys = [f"{'k' * 63}{i}" for i in range(20_000)]
    rows = [("t", {key: ""}, (1, i)) for i, key in enumerate(keys)]
    records_df = spark.createDataFrame(
        rows,
        "table_name string, cells map<string,string>, position struct<page:int, place:int>",
    )
    existing_mappings = [("t", "old", "k" * 59 + "_002")]
    mapping_df = spark.createDataFrame(
        existing_mappings,
        "table_name string, original_column string, sql_column string",
    )
    new_mapping_df = map_new_keys(
        records_df, mapping_df, mapping_df.select("table_name").limit(0)
    )
    expected_names = [
        "k" * 63,
        *(f"{'k' * 59}_{i:03d}" for i in range(1, 20_001) if i != 2),
    ]
    assert dict(new_mapping_df.drop("table_name").collect()) == dict(
        zip(keys, expected_names)
    )


def test_merges_and_compares_very_wide_rows(spark):
    old = {f"c{n}": str(n) for n in range(60_000)}
    new = {f"c{n}": None if n % 2 else str(n) for n in range(90_000, 30_000, -1)}
    df = spark.createDataFrame(
        [(old, new)], "old map<string,string>, new map<string,string>"
    )
    old_col, new_col = F.col("old"), F.col("new")
    row = df.select(
        cells.merge_cells(old_col, new_col),
        cells.from_entries(F.concat(F.map_entries(old_col), F.map_entries(new_col))),
        F.map_from_arrays(
            F.map_keys(new_col), cells.values_at(old_col, F.map_keys(new_col))
        ),
        has_changed_cells(new_col, old_col),
        has_changed_cells(new_col, cells.merge_cells(old_col, new_col)),
    ).first()
    assert row == (
        old | new,
        old | new,
        {key: old.get(key) for key in new},
        True,
        False,
    )
