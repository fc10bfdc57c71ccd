"""Test radius clustering against a sequential reference, for both single-task and tiled execution."""

import random
from collections import defaultdict

import pytest

from hearthmap.operators.leaders import assign_leaders, build_leader_tree
from hearthmap.plans.maps.clusters import radius_cluster_hierarchy, radius_clusters
from tests import brute_force
from tests.support import assert_same_rows, make_df, query

POINTS_SCHEMA = "market string, id bigint, x double, y double"


def group_by_market(rows):
    points_by_market = defaultdict(dict)
    for market, point_id, x, y in rows:
        points_by_market[market][point_id] = (x, y)
    return points_by_market.items()


def expected_leaders(rows, radius):
    return [
        (market, member, leader, len(members))
        for market, points in group_by_market(rows)
        for leader, members in brute_force.radius_groups(points, radius).items()
        for member in members
    ]


def expected_tree(rows, max_zoom):
    return [
        (market, *row)
        for market, points in group_by_market(rows)
        for row in brute_force.radius_tree(points, max_zoom)
    ]


@pytest.mark.parametrize("task_points", [10_000, 100])
def test_assigns_leaders_in_id_order_for_dense_coincident_and_collinear_points(
    spark, task_points
):
    rng = random.Random(0)
    ids = iter(rng.sample(range(1000, 9000), 2000))
    rows = [
        ("big", next(ids), rng.uniform(-400, 400), rng.uniform(-400, 400))
        for _ in range(900)
    ]
    rows += [("big", next(ids), rng.gauss(0, 25), rng.gauss(0, 25)) for _ in range(400)]
    rows += [("big", next(ids), 100.0, 100.0) for _ in range(600)]
    rows += [("big", n, 1000.0 + 50 * n, 0.0) for n in range(25)]
    rows += [
        ("small", next(ids), rng.uniform(0, 200), rng.uniform(0, 200))
        for _ in range(50)
    ]
    actual_df = assign_leaders(
        make_df(spark, POINTS_SCHEMA, rows), 50, task_points, tile_cells=9
    )
    assert_same_rows(actual_df, expected_leaders(rows, 50))


@pytest.mark.parametrize("task_points", [10_000, 60, 15])
def test_leader_tree_matches_reference_when_market_fits_one_task_at_all_some_or_no_zooms(
    spark, task_points
):
    rng = random.Random(1)
    rows = [
        ("big", n, rng.uniform(0.3, 0.55), rng.uniform(0.3, 0.55)) for n in range(200)
    ] + [("one", 999, 0.4, 0.4)]
    expected = expected_tree(rows, 2)
    assert 15 < sum(row[:2] == ("big", 1) for row in expected) <= 60
    assert_same_rows(
        build_leader_tree(make_df(spark, POINTS_SCHEMA, rows), 50, 2, task_points),
        expected,
    )


def test_radius_clusters_job_matches_reference(spark, data_dir):
    pixel_sql = "x * 512 * pow(2, opening_zoom), y * 512 * pow(2, opening_zoom)"
    rows = query(
        f"SELECT market, id, {pixel_sql} FROM market_places WHERE x IS NOT NULL AND opening_zoom <= 15",
        data_dir,
    )
    singletons = query(
        "SELECT market, id, id, 1 FROM market_places WHERE x IS NOT NULL AND opening_zoom > 15",
        data_dir,
    )
    assert_same_rows(
        radius_clusters(spark, data_dir), expected_leaders(rows, 50) + singletons
    )


def test_hierarchy_job_matches_reference(spark, data_dir):
    rows = query(
        "SELECT market, id, x, y FROM market_places WHERE x IS NOT NULL", data_dir
    )
    assert_same_rows(radius_cluster_hierarchy(spark, data_dir), expected_tree(rows, 15))
