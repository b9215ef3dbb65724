"""Test the interval lookup, nearest-neighbour and region labelling operators against brute-force results."""

import math
import random
from datetime import date, timedelta

import pytest

from milepost.operators.nearest import find_nearest_locations
from milepost.operators.regions import label_regions
from milepost.operators.stretches import find_latest_covering_reading
from milepost.session import temporary_settings
from tests.comparing import assert_same_rows, create_dataframe, collect_tuples

COORDINATE_SCHEMA = "latitude double, longitude double"


def test_finds_latest_covering_reading_for_intervals_of_any_length(spark):
    rng = random.Random(2)

    def random_date() -> date:
        return date(2022, 1, 1) + timedelta(days=rng.randrange(400))

    readings = [
        ("a", -1e300, 1e300, date(2022, 3, 1), None),
        ("a", 5.0, 5.0, random_date(), 1.0),
        (None, 0.0, 9.0, random_date(), 1.0),
    ]
    for _ in range(1200):
        start = rng.randrange(4000) / 4
        length = rng.choice([0.25, 1, 1, 7, 60, 900])
        readings.append(
            (
                rng.choice("aab"),
                start,
                start + length,
                random_date(),
                rng.choice([None, 1.0, 2.0]),
            )
        )
    points = [
        (rng.choice("abc"), rng.randrange(-40, 16000) / 8, random_date())
        for _ in range(1500)
    ]
    expected = []
    for road, position, point_date in set(points):
        covering = (
            row[3:]
            for row in readings
            if row[0] == road and row[1] <= position < row[2]
        )
        candidates = [
            (reading_date, value or 0)
            for reading_date, value in covering
            if reading_date <= point_date
        ]
        if candidates:
            expected.append(
                (
                    road,
                    position,
                    point_date,
                    max(candidates)[0],
                    max(candidates)[1] or None,
                )
            )

    points_with_nulls = [
        (None, 1.0, random_date()),
        ("a", None, random_date()),
        ("a", 1.0, None),
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = find_latest_covering_reading(
            create_dataframe(
                spark, points + points_with_nulls, "road string, at double, day date"
            ),
            create_dataframe(
                spark,
                readings,
                "road string, start double, end double, day date, value double",
            ),
            ["road"],
        )
        assert_same_rows(collect_tuples(result_df), expected)


def compute_distance_metres(start: tuple, end: tuple) -> float:
    def to_unit_vector(location: tuple) -> tuple:
        latitude, longitude = map(math.radians, location)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(start), to_unit_vector(end)) / 2))
    )


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_finds_nearest_location_in_dense_areas_at_pole_and_across_antimeridian(
    spark, crowd
):
    rng = random.Random(4)

    def generate_locations(count: int, max_offset: float) -> list[tuple]:
        def jitter(centre: float) -> float:
            return centre + rng.uniform(-max_offset, max_offset)

        locations = [(jitter(-23.5), jitter(-46.6)) for _ in range(count)]
        locations += [(jitter(10), (jitter(0) % 360) - 180) for _ in range(count // 8)]
        locations += [
            (90 - abs(jitter(0)), rng.uniform(-180, 180)) for _ in range(count // 8)
        ]
        return [
            (round(latitude, 5), round(longitude, 5))
            for latitude, longitude in locations
        ]

    equidistant_targets = [
        (0.001, 0.0),
        (-0.001, 0.0),
        (0.0, 0.001),
        (0.0, -0.001),
        (90.0, 5.0),
        (90.0, -5.0),
    ]
    targets = [
        *generate_locations(300, 0.0003),
        *generate_locations(40, 0.003),
        *equidistant_targets,
    ]
    origins = [
        *generate_locations(200, 0.005),
        *generate_locations(100, 0.0003),
        (0.0, 0.0),
        (90.0, 0.0),
        (45.0, 45.0),
        targets[0],
    ]
    nearest_df = find_nearest_locations(
        create_dataframe(spark, origins * 2, COORDINATE_SCHEMA),
        create_dataframe(spark, targets * 2, COORDINATE_SCHEMA),
        200.0,
        crowd=crowd,
    )
    nearest_by_origin = {row[:2]: row[2:] for row in collect_tuples(nearest_df)}
    assert nearest_df.count() == len(nearest_by_origin) == len(set(origins))
    for origin in origins:
        _, nearest = min(
            (round(compute_distance_metres(origin, target), 3), target)
            for target in targets
        )
        distance = compute_distance_metres(origin, nearest)
        assert nearest_by_origin[origin] == (
            (*nearest, pytest.approx(distance, abs=1e-6))
            if distance <= 200
            else (None,) * 3
        )


@pytest.mark.parametrize("tile_side", [2, 256])
def test_labels_connected_regions_across_tile_boundaries(spark, tile_side):
    rng = random.Random(6)
    cells = {
        (y, x) for y in range(-30, 30) for x in range(-30, 30) if rng.random() < 0.38
    }
    cells |= {(100 + abs(x % 80 - 40), x) for x in range(-3000, 3000)} | {
        (-9000, -18000),
        (9000, 18000),
    }
    expected, unvisited = [], set(cells)
    for root in sorted(cells):
        frontier = {root} & unvisited
        while frontier:
            unvisited -= frontier
            expected += [(*cell, *root) for cell in frontier]
            frontier = {
                (y + dy, x + dx)
                for y, x in frontier
                for dy in (-1, 0, 1)
                for dx in (-1, 0, 1)
            } & unvisited
    labelled_df = label_regions(
        create_dataframe(spark, sorted(cells), "cell_y int, cell_x int"),
        tile_side=tile_side,
    )
    assert_same_rows(collect_tuples(labelled_df), expected)
