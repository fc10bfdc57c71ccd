"""Tests for spatial searches and density clustering against brute-force references.

Low per-cube site limits force the grid cubes to be subdivided.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from hearthmap.operators import joins, nearby
from hearthmap.operators.components import connected_components
from hearthmap.operators.density import dbscan_clusters, proximity_edges
from hearthmap.operators.nearby import (
    MAX_SITES_PER_CUBE,
    any_within,
    count_within,
    nearest,
)
from hearthmap.plans.nearby.amenities import home_nearest_key_chains
from tests import brute_force
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    make_df,
    count_shuffled_rows,
    write_inputs,
)

POINTS_SCHEMA = "id bigint, kind string, size int, lat double, lng double"


def make_random_points(count, seed):
    """Generate points in a town, on the antimeridian and near the pole; about a third are nearly co-located."""
    rng, points = random.Random(seed), []
    for point_id in rng.sample(range(10 * count), count):
        lat, lng = rng.choice(
            [
                (48.1, 11.5),
                (48.1 + rng.uniform(0, 3e-6), 11.5 + rng.uniform(0, 3e-6)),
                (48.1 + rng.gauss(0, 0.001), 11.5 + rng.gauss(0, 0.001)),
                (48.1 + rng.gauss(0, 0.01), 11.5 + rng.gauss(0, 0.01)),
                (-17 + rng.gauss(0, 0.001), (rng.gauss(0, 0.001) + 360) % 360 - 180),
                (90 - rng.uniform(0, 0.002), rng.uniform(-180, 180)),
            ]
        )
        points.append((point_id, rng.choice("ab"), rng.randrange(10), lat, lng))
    return points


PROBES = make_random_points(80, seed=1)
SITES = make_random_points(400, seed=2)


def find_sites_within_radius(probe, radius, sites=SITES):
    site_distances = ((brute_force.metres(probe[3:], site[3:]), site) for site in sites)
    return sorted(
        (distance, site) for distance, site in site_distances if distance <= radius
    )


@pytest.fixture
def probes(spark):
    return make_df(spark, POINTS_SCHEMA, PROBES).toDF(
        "probe", "wanted", "own_size", "lat", "lng"
    )


@pytest.fixture
def sites(spark):
    return make_df(spark, POINTS_SCHEMA, SITES)


@pytest.mark.parametrize("cube_sites", [MAX_SITES_PER_CUBE, 20])
def test_nearest_site_per_kind(probes, sites, cube_sites):
    expected = {}
    for probe in PROBES:
        for distance, site in find_sites_within_radius(probe, 900):
            expected.setdefault((probe[0], site[1]), (site[0], distance, 1))
    result_df = nearest(
        probes, sites, ["probe"], "id", 900, per=["kind"], cube_sites=cube_sites
    )
    assert_same_rows(result_df, [key + match for key, match in expected.items()])


@pytest.fixture
def no_broadcasts(monkeypatch):
    for module in (joins, nearby):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)


@pytest.mark.parametrize("cube_sites", [MAX_SITES_PER_CUBE, 12])
def test_nearest_with_many_probes_handles_null_join_keys_and_duplicates(
    spark, no_broadcasts, cube_sites
):
    expected = []
    for probe in SITES:
        matches = [
            (site[0], d)
            for d, site in find_sites_within_radius(probe, 900, PROBES)
            if site[1] == probe[1]
        ]
        expected += [(probe[0], *match, 1) for match in matches[:1]]
    null_kind_rows = [(-1, None, 0, 48.1, 11.5)]
    probes_df = make_df(
        spark, POINTS_SCHEMA, SITES + SITES[:9] + null_kind_rows
    ).withColumnRenamed("id", "probe")
    sites_df = make_df(spark, POINTS_SCHEMA, PROBES + PROBES[:9] + null_kind_rows)
    options = {"on": ["kind"], "cube_sites": cube_sites, "many_probes": True}
    assert_same_rows(
        nearest(probes_df, sites_df, ["probe"], "id", 900, **options), expected
    )
    assert nearest(
        probes_df, sites_df.limit(0), ["probe"], "id", 900, **options
    ).isEmpty()


def test_homes_are_not_replicated_per_cube_when_stores_exceed_broadcast_threshold(
    spark, tmp_path, no_broadcasts
):
    home = {"zip": "1", "mls_status": "active", "price": 800_000, "lng": 11.5}
    data_dir = write_inputs(
        tmp_path,
        markets=[{"market": "A", "key_chains": ["Mart"]}],
        zip_areas=[{"zip": "1", "market": "A", "mapped": True}],
        places=[{"id": 1, "name": "Mart", "lat": 48.1, "lng": 11.5}],
        home_listings=[
            {**home, "listing_id": number, "lat": 48.1 + number / 1e5}
            for number in range(1000)
        ],
    )
    spark.sparkContext.setJobGroup("key chains", "")
    assert_matches_spec(
        home_nearest_key_chains(spark, data_dir), home_nearest_key_chains, data_dir
    )
    spark.sparkContext.setJobGroup("other", "")
    assert count_shuffled_rows(spark, "key chains") < 4000


def test_k_nearest_with_filter_predicate(probes, sites):
    expected = []
    for probe in PROBES:
        matches = [
            (d, site)
            for d, site in find_sites_within_radius(probe, 300)
            if site[1] == probe[1] and site[2] >= probe[2]
        ]
        expected += [
            (probe[0], site[0], d, rank)
            for rank, (d, site) in enumerate(matches[:3], 1)
        ]

    def is_large_enough(site):
        return site["size"] >= col("own_size")

    probes_df = probes.withColumnRenamed("wanted", "kind")
    options = {
        "on": ["kind"],
        "traits": ["size"],
        "accept": is_large_enough,
        "cube_sites": 60,
    }
    assert_same_rows(
        nearest(probes_df, sites, ["probe"], "id", 300, 3, **options), expected
    )


def test_counts_within_two_radii(probes, sites):
    matches_by_key = defaultdict(list)
    for probe in PROBES:
        for distance, site in find_sites_within_radius(probe, 400):
            matches_by_key[probe[0], site[1]].append((distance, site[2]))
    expected = [
        (
            *key,
            sum(distance <= 90 for distance, _ in matches),
            len(matches),
            max(size for _, size in matches),
        )
        for key, matches in matches_by_key.items()
    ]
    assert_same_rows(
        count_within(
            probes, sites, ["probe"], [90, 400], "size", per=["kind"], cube_sites=50
        ),
        expected,
    )


def test_any_within_radius(probes, sites):
    expected = {
        (probe[0], site[1])
        for probe in PROBES
        for _, site in find_sites_within_radius(probe, 40)
    }
    assert_same_rows(
        any_within(probes, sites, ["probe"], 40, per=["kind"], cube_sites=50), expected
    )


def test_proximity_edges_match_all_pairs_components_with_far_fewer_edges(sites):
    pairs = [
        (a[0], b[0])
        for a in SITES
        for _, b in find_sites_within_radius(a, 60)
        if a[1] == b[1]
    ]
    edges = proximity_edges(sites, 60, on=["kind"]).collect()
    assert brute_force.components(edges) == brute_force.components(pairs)
    assert len(edges) < 2 * len(SITES) < len(pairs) / 10


def test_dbscan_clusters(spark):
    distinct_sites = list({site[3:]: site for site in SITES}.values())
    neighbors = {
        site[0]: [
            other[0] for _, other in find_sites_within_radius(site, 50, distinct_sites)
        ]
        for site in distinct_sites
    }
    core_ids = {
        site_id for site_id, neighbor_ids in neighbors.items() if len(neighbor_ids) >= 5
    }
    core_components = brute_force.components(
        (a, b) for a in core_ids for b in neighbors[a] if b in core_ids
    )
    expected = []
    for site_id, neighbor_ids in neighbors.items():
        nearest_core = (
            site_id
            if site_id in core_ids
            else next((other for other in neighbor_ids if other in core_ids), None)
        )
        role = (
            "core"
            if site_id in core_ids
            else "noise" if nearest_core is None else "border"
        )
        expected.append(
            (
                site_id,
                role,
                (
                    None
                    if nearest_core is None
                    else min(core_components.get(nearest_core, {nearest_core}))
                ),
            )
        )
    assert {row[1] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(
        dbscan_clusters(make_df(spark, POINTS_SCHEMA, distinct_sites), 50, 5).select(
            "id", "role", "group_id"
        ),
        expected,
    )


@pytest.mark.parametrize("task_edges", [10_000, 20])
def test_connected_components_on_path_star_and_random_graphs(spark, task_edges):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-5, 2**40 + n) for n in range(300)]
        + [(7, 7), (9000, 9000)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    expected = [
        (node, min(members), len(members))
        for node, members in brute_force.components(edges).items()
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges), task_edges),
        expected,
    )
