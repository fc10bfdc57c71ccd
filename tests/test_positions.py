"""Tests for zip and coordinate repair and map viewport fitting, using hand-computed cases."""

from math import log2, nan

import pytest

from hearthmap.plans.maps.views import fit_market_views
from hearthmap.plans.places.repairs import repair_zips_and_points
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.tables import Outputs
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    write_inputs,
)

# 50 km equals 0.449661 degrees of latitude.
CASES = [
    (("00123", 40.44966, -70.0), ("00123", 40.44966, -70.0, "kept", "kept")),
    (("00123", 40.44967, -70.0), ("00123", 40.44967, -70.0, "kept", "unrepaired")),
    ((" 123 -45-6", -70.0, 40.0), ("00123", 40.0, -70.0, "repaired", "swapped")),
    (("123", 40.0, 70.0), ("00123", 40.0, -70.0, "repaired", "lng_sign")),
    (("123", -40.0, -70.0), ("00123", 40.0, -70.0, "repaired", "lat_sign")),
    (("00123", -40.0, 70.0), ("00123", -40.0, 70.0, "kept", "unrepaired")),
    (("00123", nan, None), ("00123", nan, None, "kept", "unrepaired")),
    (("001234", -70.0, 40.0), ("001234", -70.0, 40.0, "unknown", "unchecked")),
    (("654321-", -5.0, 5.0), ("654321", 5.0, -5.0, "repaired", "swapped")),
    ((None, 40.0, -70.0), (None, 40.0, -70.0, "unknown", "unchecked")),
]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [
        dict(zip(("zip", "lat", "lng"), original, strict=True)) for original, _ in CASES
    ]
    names = "abaccdefgh"
    return write_inputs(
        tmp_path,
        zip_areas=[
            {"zip": "00123", "lat": 40.0, "lng": -70.0},
            {"zip": "654321", "lat": 5.0, "lng": -5.0},
        ],
        places=[
            {"id": n, "name": names[n], "category": "Gym", "phone": "", **row}
            for n, row in enumerate(rows)
        ],
        home_listings=[
            {"listing_id": n, "price": n, **row} for n, row in enumerate(rows)
        ],
    )


def test_repairs_are_applied_only_when_confirmed_by_zip_area(spark, folder):
    expected = [
        (name, n, *repaired)
        for name in ("places", "home_listings")
        for n, (_, repaired) in enumerate(CASES)
    ]
    assert_same_rows(repair_zips_and_points(spark, folder), expected)


def test_interrupted_repair_records_changes_exactly_once_and_is_idempotent(
    spark, folder, stop_after
):
    table_names = "places", "home_listings"
    original_dfs = {
        name: Inputs(spark, folder)[name].drop("zip", "lat", "lng")
        for name in table_names
    }
    for num_writes in (1, 2):
        with stop_after(num_writes), pytest.raises(SimulatedCrash):
            repair_zips_and_points(spark, folder, folder)
    repair_zips_and_points(spark, folder, folder)
    files_before_rerun = [list_data_files(f"{folder}/{name}") for name in table_names]
    repair_zips_and_points(spark, folder, folder)
    assert files_before_rerun == [
        list_data_files(f"{folder}/{name}") for name in table_names
    ]

    def read_table(name):
        return Outputs(spark, folder).table(name).read()

    for name in table_names:
        assert_same_rows(read_table(name).drop("zip", "lat", "lng"), original_dfs[name])
        assert_same_rows(
            read_table(name).select("zip", "lat", "lng"),
            [repaired[:3] for _, repaired in CASES],
        )
    old_values = [(name, n, *CASES[n][0]) for name in table_names for n in (2, 3, 4, 8)]
    assert_same_rows(
        read_table("position_repairs").select("source", "id", "old.*"), old_values
    )
    reasons = {
        **dict.fromkeys([1, 5, 6], "no_point_near_zip"),
        **dict.fromkeys([7, 9], "unknown_zip"),
    }
    assert_same_rows(
        read_table("broken_positions").select("id", "reason"), [*reasons.items()] * 2
    )
    assert_same_rows(read_table("repair_collisions"), [("a", "00123", "Gym", 2, 1)])


def test_viewport_fits_across_antimeridian_and_ignores_misplaced_points(
    spark, tmp_path
):
    view = {"center_lat": 1.0, "center_lng": 179.9, "zoom": 11.0}
    # At zoom 11, half the viewport width is 0.2197 degrees.
    points = [
        ("wide", 179.9),
        ("wide", 179.9),
        ("wide", -179.89),
        ("wide", -179.7),
        ("wide", 170.0),
        ("one", 179.8),
    ]
    data_dir = write_inputs(
        tmp_path,
        markets=[{"market": name, **view} for name in ("wide", "one", "none")],
        zip_areas=[
            {"zip": name, "market": name, "mapped": True, "lat": 1.0, "lng": 180.0}
            for name in ("wide", "one")
        ],
        places=[
            {"id": n, "zip": name, "lat": 1.0, "lng": lng}
            for n, (name, lng) in enumerate(points)
        ],
    )
    expected_wide = ("wide", 4, 1.0, -179.9, log2(1280 / 512 * 360 / 0.4), 1)
    expected = [
        expected_wide,
        ("one", 1, 1.0, 179.8, 15.0, 0),
        ("none", 0, *view.values(), 0),
    ]
    assert_same_rows(fit_market_views(spark, data_dir), expected)
