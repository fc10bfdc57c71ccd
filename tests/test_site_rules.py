"""Unit tests for each operator's business rules, using hand-computed expected results."""

from math import nan

from hearthmap.operators import clusters, directory, listings, places, videos
from hearthmap.operators.chains import with_key_flag
from hearthmap.operators.markets import backfill_market, filter_zip_scope
from hearthmap.sources import schemas
from tests.support import make_arrow_table, assert_same_rows, make_df


def table(spark, name, *rows):
    return spark.createDataFrame(
        make_arrow_table(rows, schemas.SCHEMAS_BY_TABLE[name]),
        schemas.SCHEMAS_BY_TABLE[name],
    )


def zip_areas(spark):
    return make_df(
        spark,
        "zip string, market string, mapped boolean",
        [("01", "AZ", True), ("02", "AZ", False)],
    )


def test_backfill_uses_all_zips_but_scope_filter_uses_only_mapped_zips(spark):
    df = make_df(
        spark,
        "zip string, market string",
        [("01", "CA"), ("02", None), ("1", "CA"), (None, None)],
    )
    assert_same_rows(
        backfill_market(df, zip_areas(spark)),
        [("01", "AZ"), ("02", "AZ"), ("1", "CA"), (None, None)],
    )
    assert_same_rows(filter_zip_scope(df, zip_areas(spark)), [("01", "AZ")])


def test_routing_prefers_zip_over_name_and_defaults_invalid_rating_to_four(spark):
    requests = [
        ("1", "a", None, "4.5abc"),
        ("1", None, "gyms", "0"),
        ("", "a", "gyms", "abc"),
        (None, "", None, None),
    ]
    routed_df = directory.route_business_requests(
        make_df(
            spark, "zip string, name string, categories string, rating string", requests
        )
    )
    expected = [
        ("area", 50, "restaurants,food", 4.5),
        ("area", 50, "gyms", 4.0),
        ("lookup", 1, None, 4.0),
        ("invalid", None, None, 4.0),
    ]
    assert_same_rows(
        routed_df.select("mode", "row_limit", "categories", "rating_min"), expected
    )


def test_business_matches_once_per_category_group_with_shared_alias(spark):
    groups_df = make_df(
        spark,
        "category string, aliases string",
        [("Coffee", "cafes,roasters"), ("Gym", "gyms")],
    )
    businesses = [(1, ["cafes", "roasters", None, "gyms"]), (2, ["Cafes"]), (3, None)]
    matched_df = directory.match_category_groups(
        make_df(spark, "id int, aliases array<string>", businesses), groups_df
    )
    assert_same_rows(matched_df.select("id", "category"), [(1, "Coffee"), (1, "Gym")])


def test_normalizes_businesses_with_missing_fields(spark):
    businesses_df = table(
        spark,
        "businesses",
        {"location": {"address1": "", "city": "Town", "state": "AZ"}},
        {},
    )
    ride_url = "https://ride.example/?destination=%20"
    actual_df = directory.normalize_businesses(businesses_df).select(
        "address", "phone", "lat", "waymo_url"
    )
    assert_same_rows(
        actual_df, [("Town, AZ", "", None, f"{ride_url}Town"), ("", "", None, ride_url)]
    )


def test_key_chain_flag_requires_exact_match_within_market(spark):
    markets_df = make_df(
        spark,
        "market string, key_chains array<string>",
        [("AZ", ["Elvo", None]), ("CA", [])],
    )
    expected = [
        ("AZ", "Elvo", None, True),
        ("AZ", "Elvo #4", "Elvo", True),
        ("AZ", "Elvo #4", None, False),
        ("CA", "Elvo", "Elvo", False),
    ]
    places_df = make_df(
        spark, "market string, name string, chain string", [row[:3] for row in expected]
    )
    assert_same_rows(with_key_flag(places_df, markets_df), expected)


def test_other_category_is_display_only_and_not_filterable(spark):
    places_df = table(
        spark,
        "places",
        *({"market": "AZ", "category": category} for category in (None, "gym", "Gym")),
    )
    groups_df = table(spark, "category_groups", {"category": "Gym", "color": "#111111"})
    features_df = places.place_features(
        places_df, table(spark, "markets", {"market": "AZ"}), groups_df
    )
    expected = [("Other", "#00CED1"), ("gym", "#00CED1"), ("Gym", "#111111")]
    assert_same_rows(features_df.select("category", "color"), expected)
    assert places.filter_category(places_df, "Other").isEmpty()


def test_marker_styles_change_at_two_eight_and_twenty_places(spark):
    expected = [
        (1, False, "point", 8, 1.5, "own", None),
        (1, True, "point", 11, 3.0, "own", "Elvo"),
        (7, True, "cluster", 20, 2.0, "#00CED1", "7"),
        (8, True, "cluster", 30, 2.0, "#00A8AA", "8"),
        (19, True, "cluster", 30, 2.0, "#00A8AA", "19"),
        (20, True, "cluster", 40, 2.0, "#007B7D", "20"),
    ]
    nodes_df = make_df(
        spark, "point_count bigint, is_key boolean", [row[:2] for row in expected]
    )
    styled_df = clusters.split_map_layers(
        nodes_df.selectExpr("*", "'own' AS color", "'Elvo' AS name")
    )
    assert_same_rows(styled_df.drop("name"), expected)


def test_cluster_expands_at_first_split_and_coincident_points_never_split(spark):
    # A cell is 35.16 degrees wide at zoom 0, so longitudes 1 and 5 first fall into different cells at zoom 3.
    points = [
        ("A", 1, 10.0, 1.0 - 180),
        ("A", 2, 10.0, 1.0 - 180),
        ("A", 3, 10.0, 5.0 - 180),
    ]
    pyramid_df = clusters.build_cell_pyramid(
        make_df(spark, "market string, id bigint, lat double, lng double", points)
    )
    actual_df = clusters.with_expansion_zoom(pyramid_df).select(
        "zoom", "point_count", "expansion_zoom", "child_count"
    )
    assert_same_rows(
        actual_df,
        [(zoom, 3, 3, 2) if zoom < 3 else (zoom, 2, 16, 2) for zoom in range(16)],
    )


def test_featured_listings_use_inclusive_price_threshold_and_keep_unmappable_rows(
    spark,
):
    rows = [
        (1, "01", 749_999, "active", 33.3, -112.0),
        (2, "01", 750_000, "active", 33.3, -112.0),
        (3, "01", 900_000, "Active", 33.3, -112.0),
        (4, "02", 900_000, "active", 33.3, -112.0),
        (5, "01", 900_000, "active", 0.0, -112.0),
        (6, "01", 900_000, "active", 33.3, nan),
    ]
    listings_df = make_df(
        spark,
        "id int, zip string, price bigint, mls_status string, lat double, lng double",
        rows,
    )
    featured_df = listings.mark_mappable(
        listings.filter_featured_listings(listings_df, zip_areas(spark))
    )
    assert_same_rows(
        featured_df.select("id", "has_marker", "lng"),
        [(2, True, -112.0), (5, False, None), (6, False, None)],
    )


def test_videos_without_slot_default_to_market_center_and_playlist_wraps(spark):
    market = {"center_lng": 9.0, "center_lat": 9.0, "slots": [{"lng": 1.0, "lat": 2.0}]}
    markets_df = table(
        spark, "markets", {"market": "A", **market}, {"market": "B", **market}
    )
    video_rows = [("A", 0, "a"), ("A", 1, None), ("A", 2, "c"), ("B", 0, "z")]
    assigned_df = videos.assign_slots(
        make_df(spark, "market string, pos int, video_id string", video_rows),
        markets_df,
    )
    expected = [
        ("a", 1.0, 2.0, "c", None, "1 / 3"),
        (None, 9.0, 9.0, "a", "c", "2 / 3"),
        ("c", 9.0, 9.0, None, "a", "3 / 3"),
        ("z", 1.0, 2.0, "z", "z", "1 / 1"),
    ]
    assert_same_rows(
        videos.with_playlist_neighbors(assigned_df).drop("market", "pos"), expected
    )


def test_pagination_covers_all_results_and_last_page_has_no_token(spark):
    ranked_df = make_df(
        spark, "terms string, rank int", [("q", rank) for rank in range(1, 5)]
    )
    requests_df = make_df(
        spark,
        "terms string, offset bigint, size bigint",
        [("q", 0, 2), ("q", 2, 2), ("q", 4, 2)],
    )
    actual_df = videos.paginate_results(requests_df, ranked_df).select(
        "offset", "rank", "next_page_token"
    )
    assert_same_rows(actual_df, [(0, 1, "2"), (0, 2, "2"), (2, 3, None), (2, 4, None)])
