"""Hand-computed boundary cases for jobs that implement their core business rule in the job itself."""

import json
import math

import pytest

from hearthmap.jobs import discover_jobs
from tests.support import assert_same_rows, at, write_inputs

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables. Defaults: market A, zip 1 at (10, 10) and one category."""
    default_tables = {
        "markets": [
            {"market": "A", "video_query": "tour", "key_chains": [], "zoom": 12.0}
        ],
        "zip_areas": [
            {
                "zip": "1",
                "market": "A",
                "mapped": True,
                "lat": 10.0,
                "lng": 10.0,
                "city": "Town",
            }
        ],
        "category_groups": [{"category": "Gym", "aliases": "gyms,yoga"}],
    }
    return lambda job, **tables: discover_jobs()[job](
        spark, write_inputs(tmp_path, **default_tables | tables)
    )


def make_rows_with_ids(id_column, rows, **defaults):
    return [
        {id_column: row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)
    ]


def north(metres):
    return 10 + metres / METRES_PER_DEGREE


def directory_pages(*pages):
    """Build ingest page rows from (day, status, entries) tuples."""
    rows = [
        {
            "fetched_at": at(days=day),
            "status": status,
            "body": json.dumps({"businesses": entries}),
        }
        for day, status, entries in pages
    ]
    return make_rows_with_ids("request_id", rows, zip="1", categories="gyms,yoga")


def geocoded(*hit_latitudes):
    """Build one feed row and one geocoder page for each list of hit latitudes."""
    bodies = [
        json.dumps([{"lat": str(lat), "lon": "10"} for lat in hits])
        for hits in hit_latitudes
    ]
    pages = [
        {"q": f"{number} Oak St", "body": body} for number, body in enumerate(bodies, 1)
    ]
    return {
        "listing_feed": make_rows_with_ids(
            "feed_id",
            [{"address": page["q"]} for page in pages],
            zip="1",
            received_at=at(),
        ),
        "geocode_pages": make_rows_with_ids(
            "request_id", pages, status=200, fetched_at=at()
        ),
    }


def test_ingest_report_uses_latest_page_by_fetch_time_not_arrival_order(run):
    pages = directory_pages(
        (2, 200, [{"rating": 4}, {"rating": 3.99}]),
        (1, 429, []),
        (0, 200, [{"rating": 5}] * 3),
    )
    expected = [("A", "1", "Gym", "ok", 3, 1, 1), (None, None, None, "total", 3, 1, 1)]
    assert_same_rows(run("ingest_report", business_pages=pages * 2), expected)


@pytest.mark.parametrize(("qualified", "lost", "cutoff"), [(50, 0, None), (51, 1, 4.5)])
def test_search_limit_truncates_results_after_50_businesses(
    run, qualified, lost, cutoff
):
    rows = [
        {"rating": rating, "url": str(rating)}
        for rating in [*[4.5] * (qualified - 1), 4.0, 3.99]
    ]
    businesses = make_rows_with_ids(
        "business_id", rows, zip="1", aliases=["yoga", None, "gyms", "yoga"]
    )
    result_df = run(
        "search_limit_losses",
        businesses=businesses,
        places=[{"id": 1, "yelp_url": "4.0"}],
    )
    assert_same_rows(
        result_df,
        [("A", "1", "Gym", qualified + 1, qualified, lost, cutoff, qualified - 1)],
    )


@pytest.mark.parametrize(
    ("entries", "expected"), [(49, [(1, "gone", "1", "Gym", at())]), (50, [])]
)
def test_absence_from_full_page_does_not_mark_place_vanished(run, entries, expected):
    pages = directory_pages(
        (0, 200, [{"name": "gone"}]),
        (1, 200, [{"name": "open"}] * entries),
        (2, 200, []),
    )
    places = make_rows_with_ids(
        "id", [{"name": "gone"}, {"name": "open"}], zip="1", category="Gym"
    )
    assert_same_rows(
        run("vanished_places", business_pages=pages, places=places), expected
    )


def test_asking_price_expires_after_exactly_four_weeks(run):
    feed_rows = [
        {"address": "a", "received_at": at(), "price": 750_000},
        {"address": "b", "received_at": at(microseconds=-1), "price": 749_999},
    ]
    weekly_metrics = [(1, 749_999.0, 0), *[(2, 749_999.5, 1)] * 3, (1, 750_000.0, 1)]
    expected = [
        ("A", at(weeks=week), *metrics) for week, metrics in enumerate(weekly_metrics)
    ]
    assert_same_rows(
        run(
            "weekly_asking_prices",
            listing_feed=make_rows_with_ids("feed_id", feed_rows, zip="1"),
        ),
        expected,
    )


def test_refresh_diff_reports_first_matching_change_type(run):
    listings = [
        ("a", "sold", 9),
        ("A ", "active", 1),
        ("b", "Active", 1),
        ("c", "active", None),
        ("d", "active", 1),
    ]
    listings = [
        dict(zip(("address", "mls_status", "price"), row, strict=True))
        for row in listings
    ]
    feed = [
        {"address": address, "price": price}
        for address, price in zip("abce", (1, 2, 1, 1), strict=True)
    ]
    result_df = run(
        "listing_refresh_diff",
        home_listings=make_rows_with_ids("listing_id", listings, zip="1"),
        listing_feed=make_rows_with_ids("feed_id", feed, zip="1", received_at=at()),
    )
    expected = zip(
        "abcde", ("unchanged", "reactivated", "repriced", "removed", "new"), strict=True
    )
    assert_same_rows(result_df.select("address_key", "change_type"), expected)


def test_geocode_is_flagged_far_only_when_rounded_distance_exceeds_50_km(run):
    result_df = run(
        "geocode_outliers", **geocoded([north(50_000.4)], [north(50_000.6)], [0], [])
    )
    assert_same_rows(
        result_df.select("feed_id", "distance_m", "problem"),
        [(2, 50_001, "far"), (3, None, "unusable")],
    )


def test_invalid_geocode_falls_back_to_first_hit_within_range(run):
    hits = (
        [0, north(50_001), north(50_000), north(1)],
        [north(5), north(1)],
        [0, north(60_000)],
    )
    result_df = run("repair_geocodes", **geocoded(*hits))
    assert_same_rows(
        result_df.select("feed_id", "hit_rank", "distance_m"), [(1, 2, 50_000)]
    )


def test_only_listings_without_valid_coordinates_are_geocoded(run):
    listings = [{"address": "1 Oak St", "lat": 5.0, "city": "Own"}, {"address": " "}]
    listings += [
        {"address": f" {number} OAK  st", "lat": 0.0, "city": ""}
        for number in (3, 2, 1)
    ]
    listings = make_rows_with_ids("listing_id", listings, zip="1", lng=5.0)
    result_df = run(
        "locate_stored_listings", home_listings=listings, **geocoded([11], [91], [])
    )
    expected = [
        ("kept", 5.0, "Own"),
        ("no_address", None, "Town"),
        ("no_hit", 0.0, "Town"),
        ("unusable", 0.0, "Town"),
    ]
    assert_same_rows(
        result_df.select("outcome", "lat", "city"),
        [*expected, ("geocoded", 11.0, "Town")],
    )


def test_catalog_link_picks_lowest_edit_distance_within_200_metres(run):
    catalog = [
        ("café y", 1),
        ("CAFÉ  X", 200.4),
        ("abcdxy", 5),
        ("mnoxyz", 5),
        ("far", 200.6),
    ]
    catalog = [
        {"name": n, "url": n, "coordinates": {"latitude": north(m), "longitude": 10.0}}
        for n, m in catalog
    ]
    places = make_rows_with_ids(
        "id",
        [{"name": name} for name in ("Café x", "abcd", "mnopqr", "far")],
        lat=10.0,
        lng=10.0,
    )
    result_df = run(
        "link_places_to_catalog",
        places=places,
        businesses=make_rows_with_ids("business_id", catalog),
    )
    assert_same_rows(
        result_df,
        [
            (1, 2, 0, 200, "CAFÉ  X"),
            (2, 3, 2, 5, "abcdxy"),
            (3, *[None] * 4),
            (4, *[None] * 4),
        ],
    )


def test_501st_place_is_excluded_from_badges_and_starts_second_page(run):
    places = make_rows_with_ids(
        "id", [*[{"category": "gym"}] * 499, *[{"category": "Gym"}] * 2], zip="1"
    )
    expected_badges = [
        ("all", 500, 500, 1, "500 businesses", "500 places"),
        ("Gym", 500, 1, 1, "1 businesses", "500 places"),
    ]
    assert_same_rows(run("badge_counts", places=places).drop("market"), expected_badges)
    expected_pages = [("all", 1, 500), ("Gym", 1, 1), ("all", 2, 1), ("Gym", 2, 1)]
    assert_same_rows(
        run("page_feature_collections", places=places).drop("market", "geojson"),
        expected_pages,
    )


def test_zip_profiles_exclude_invalid_ratings_and_prices(run):
    places = [
        {"rating": rating, "yelp_url": url}
        for rating, url in [(5.0, "a"), (1.0, "a"), (5.1, ""), (0.0, None)]
    ]
    listings = [{"price": price} for price in (0, 10, 21)] + [
        {"price": 99, "mls_status": "Active"}
    ]
    listings = make_rows_with_ids("listing_id", listings, zip="1", mls_status="active")
    result_df = run(
        "zip_profiles",
        places=make_rows_with_ids("id", places, zip="1"),
        home_listings=listings,
    )
    rollup_levels = [("zip", "A", "1"), ("market", "A", None), ("all", None, None)]
    assert_same_rows(
        result_df, [(*level, 4, 1, 3.0, 3, 15.5) for level in rollup_levels]
    )


def test_business_is_attributed_to_highest_priority_matching_chain(run):
    rows = [("Velvo Mart", 5.0), ("ELVO", 0.0), ("mart", 5.5), (None, 4.0)]
    businesses = make_rows_with_ids(
        "business_id",
        [{"name": name, "rating": rating} for name, rating in rows],
        zip="1",
    )
    chains = make_rows_with_ids("priority", [{"chain": "Elvo"}, {"chain": "Mart"}])
    expected = [
        ("Elvo", 2, 0.5, 5.0, 1.25),
        ("Mart", 1, 0.25, None, None),
        ("(independent)", 1, 0.25, 4.0, 1.0),
    ]
    assert_same_rows(
        run("chain_footprint", businesses=businesses, chain_names=chains).drop(
            "market", "zips"
        ),
        expected,
    )


def test_unlisted_chain_requires_three_stores(run):
    names = ["Joe's", " JOE'S", "joe's  ", "Joes", *["Velvo", " ", None] * 3]
    businesses = make_rows_with_ids("business_id", [{"name": name} for name in names])
    result_df = run(
        "discover_unlisted_chains",
        businesses=businesses,
        chain_names=[{"chain": "Elvo", "priority": 1}],
    )
    assert_same_rows(result_df, [("joe's", 3)])


def test_quality_audit_counts_each_violation_just_past_its_threshold(run):
    valid_row = {
        "name": "a",
        "zip": "1",
        "market": "A",
        "category": "Gym",
        "yelp_url": "u",
        "rating": 5.0,
    }
    overrides = [
        {},
        {"name": " "},
        {"lat": 0.0},
        {"lat": north(50_001)},
        {"rating": 5.01},
        {"category": "gym"},
    ]
    overrides += [
        {"yelp_url": ""},
        {"market": None},
        {"zip": "2", "market": "B", "rating": None},
    ]
    result_df = run(
        "place_quality_audit",
        places=make_rows_with_ids(
            "id", overrides, **valid_row, lat=north(50_000), lng=10.0
        ),
    )
    assert_same_rows(result_df, [("A", 8, *[1] * 7), (None, 1, *[0] * 7)])


def test_channel_leaders_keep_top_five_but_compute_shares_over_all_channels(run):
    items = [
        {"id": {"videoId": "v"}, "snippet": {"channelTitle": channel}}
        for channel in [*"ffabcdE", ""]
    ]
    pages = make_rows_with_ids(
        "request_id",
        [{}, {"page_token": "8"}],
        q="tour",
        status=200,
        body=json.dumps({"items": items}),
    )
    result_df = run(
        "video_channel_leaders",
        video_pages=[{**page, "fetched_at": at()} for page in pages * 2],
    )
    runners_up = [
        ("A", rank, channel, 1, 1, 1 / 7) for rank, channel in enumerate("Eabc", 2)
    ]
    assert_same_rows(result_df, [("A", 1, "f", 2, 1, 2 / 7), *runners_up])


def test_video_match_requires_full_street_address_in_title(run):
    listings = make_rows_with_ids(
        "listing_id",
        [{"address": "12 Oak St, Town"}, {"address": "Oak St"}],
        mls_status="active",
    )
    titles = [
        "Tour: 12 OAK st. and 12 Oak St!",
        "112 Oak St",
        "12 Oak Street",
        "12 St Oak",
    ]
    videos = [
        {"video_id": str(i), "title": title, "kind": "video"}
        for i, title in enumerate(titles)
    ]
    assert_same_rows(
        run("listing_video_matches", home_listings=listings, video_catalog=videos),
        [(1, "0", "12 oak st")],
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("ingest_report", 301),
        ("search_limit_losses", 300),
        ("badge_counts", 301),
        ("neighborhood_types", 1),
    ],
)
def test_job_supports_hundreds_of_categories(run, job, rows):
    groups = [{"category": f"c{i}", "aliases": f"a{i}"} for i in range(300)]
    assert (
        len(
            run(
                job,
                category_groups=groups,
                places=make_rows_with_ids("id", groups, zip="1"),
            ).collect()
        )
        == rows
    )


def test_churn_compares_distinct_high_rated_urls_and_skips_failed_pages(run):
    a, b, c = ({"url": url, "rating": 4} for url in "abc")
    later_entries = [b, b, c, {"url": "a", "rating": 3.99}, {"url": "", "rating": 5}]
    pages = directory_pages(
        (2, 200, later_entries), (1, 500, [c]), (0, 200, [a, b]), (2, 200, None)
    )
    expected = [("1", "Gym", 1, 3, 1, 1, 1), ("1", "Gym", 4, 1, 0, 2, 0)]
    assert_same_rows(run("search_result_churn", business_pages=pages * 2), expected)


def test_rating_history_opens_new_period_on_revert_and_deduplicates_by_timestamp(run):
    observations = [(3, [4]), (0, [4]), (1, [4, 1]), (2, [1]), (2, [None, 5])]
    pages = directory_pages(
        *(
            (day, 200, [{"url": "a", "rating": rating} for rating in ratings])
            for day, ratings in observations
        )
    )
    expected = [
        (1, 4.0, at(), at(days=2), 2),
        (2, 5.0, at(days=2), at(days=3), 1),
        (3, 4.0, at(days=3), None, 1),
    ]
    assert_same_rows(
        run("business_rating_history", business_pages=pages).drop("url"), expected
    )


def test_price_outlier_must_exceed_six_deviations_in_zip_with_at_least_five_listings(
    run,
):
    prices = {
        "1": [94, 99, 100, 101, 107],
        "four": [99, 100, 101, 900],
        "flat": [5, 5, 5, 5, 900],
    }
    listings = make_rows_with_ids(
        "listing_id",
        [
            {"zip": zip_code, "price": price}
            for zip_code in prices
            for price in prices[zip_code]
        ],
        sqft=1,
    )
    assert_same_rows(
        run("listing_price_outliers", home_listings=listings),
        [(5, "1", 107.0, 100.0, 1.0, "high")],
    )


def test_amenity_at_1000_metres_counts_with_zero_score_and_lower_price_breaks_ties(run):
    offsets_and_prices = [
        (1000.4, 800_000),
        (1000.6, 750_000),
        (400, 900_000),
        (0, 749_999),
    ]
    rows = [
        {"lat": north(metres), "price": price} for metres, price in offsets_and_prices
    ]
    listings = make_rows_with_ids(
        "listing_id", rows, zip="1", lng=10.0, mls_status="active"
    )
    gyms = make_rows_with_ids(
        "id",
        [{"lat": 10.0, "rating": 4}, {"lat": north(400), "rating": 5.1}],
        lng=10.0,
        category="Gym",
    )
    expected = [
        ("A", 1, 3, 900_000, 600, 1),
        ("A", 2, 2, 750_000, 0, 0),
        ("A", 3, 1, 800_000, 0, 1),
    ]
    assert_same_rows(
        run("rank_homes_by_amenities", home_listings=listings, places=gyms), expected
    )


@pytest.mark.parametrize(
    ("metres", "nearest"), [(25_000.4, (2, 25_000)), (25_000.6, (None, None))]
)
def test_category_gap_ignores_low_rated_places_and_reports_nearest_within_25_km(
    run, metres, nearest
):
    rows = [
        {"zip": "1", "lat": 10.0, "rating": 3.9},
        *[{"zip": "2", "lat": north(metres), "rating": 5}] * 2,
    ]
    listings = make_rows_with_ids(
        "listing_id", [{"mls_status": "active"}, {"mls_status": "Active"}], zip="1"
    )
    gaps_df = run(
        "category_gaps",
        places=make_rows_with_ids("id", rows, lng=10.0, category="Gym"),
        home_listings=listings,
    )
    assert_same_rows(gaps_df, [("A", "1", "Gym", *nearest, 1)])


def test_colocation_counts_distinct_sites_within_200_metres_in_each_direction(run):
    sites = [("Tea", 0), ("Gym", 200.4), ("Gym", 200.4), ("Gym", 200.6)]
    places = make_rows_with_ids(
        "id",
        [{"category": category, "lat": north(metres)} for category, metres in sites],
        lng=10.0,
    )
    result_df = run(
        "category_colocation",
        places=places,
        category_groups=[{"category": "Gym"}, {"category": "Tea"}],
    )
    assert_same_rows(result_df, [("Gym", "Tea", 2, 1, 0.5), ("Tea", "Gym", 1, 1, 1.0)])


def test_nearest_zip_tie_on_rounded_distance_resolves_to_lower_zip(run):
    zip_areas = [
        {"zip": code, "market": "A", "lat": north(metres), "lng": 10.0}
        for code, metres in (("1", 0), ("2", 2000))
    ]
    zips_and_offsets = [
        ("2", 1000.4),
        ("2", 1000.6),
        (None, 27_000.4),
        (None, 27_000.6),
    ]
    places = make_rows_with_ids(
        "id",
        [{"zip": code, "lat": north(metres)} for code, metres in zips_and_offsets],
        lng=10.0,
    )
    expected = [(1, "2", "1", "A", 1000), (3, None, "2", "A", 25_000)]
    assert_same_rows(
        run("misfiled_places", places=places, zip_areas=zip_areas), expected
    )


def test_entity_resolution_is_transitive_over_name_phone_and_url_and_ignores_empty_values(
    run,
):
    rows = [
        {"lat": north(0), "name": " Iron  GYM"},
        {"lat": north(100.4), "name": "iron gym", "phone": "(555) 01"},
        {"lat": north(200), "phone": "55501", "yelp_url": "page"},
        {"yelp_url": "page"},
        {"lat": north(-100.6), "name": "iron gym", "phone": "n/a", "yelp_url": ""},
        {"lat": north(-100.6), "phone": "n/a", "yelp_url": ""},
    ]
    expected = [*((place_id, 1, 4) for place_id in range(1, 5)), (5, 5, 1), (6, 6, 1)]
    assert_same_rows(
        run(
            "resolve_business_entities", places=make_rows_with_ids("id", rows, lng=10.0)
        ),
        expected,
    )


def test_listing_keeps_latest_successful_geocode_despite_later_failures(run):
    hits_json = '[{"lat": " 12.5N", "lon": "east"}, {"lat": "1", "lon": "1"}]'
    responses = [
        (" A  st", 1, 200, hits_json),
        ("a st", 0, 200, "[{}]"),
        ("a st", 2, 200, "[]"),
        ("a st", 3, 500, hits_json),
    ]
    responses += [("b st", 0, 200, "[]"), ("b st", 1, 500, ""), ("c st", 0, 200, "{}")]
    pages = [
        {"q": q, "fetched_at": at(days=day), "status": status, "body": body}
        for q, day, status, body in responses
    ]
    feed = make_rows_with_ids(
        "feed_id",
        [{"address": address} for address in ("a st", "b st", "c st", "d st", "  ")],
        received_at=at(),
    )
    expected = [
        (feed_id, outcome, *[None] * 4)
        for feed_id, outcome in enumerate(
            ["no_hit", "failed", "not_asked", "no_address"], 2
        )
    ]
    result_df = run(
        "geocode_listing_feed",
        listing_feed=feed * 2,
        geocode_pages=make_rows_with_ids("request_id", pages),
    )
    assert_same_rows(result_df, [(1, "found", 1, 2, 12.5, None), *expected])


def test_video_proxy_validates_query_first_and_keeps_items_with_missing_fields(run):
    item = {
        "id": {"videoId": "v"},
        "snippet": {"thumbnails": {"medium": {"url": ""}, "default": {"url": "small"}}},
    }
    valid_body = json.dumps({"nextPageToken": "2", "items": [item, {}]})
    rows = [
        {"max_results": "", "page_token": ""},
        {"q": "", "status": 403},
        {"status": 403},
        {"body": valid_body[:-1]},
    ]
    pages = make_rows_with_ids(
        "request_id", rows, q=" ", status=299, body=valid_body, fetched_at=at()
    )
    columns = (
        "request_id",
        "pos",
        "reply_status",
        "max_results",
        "page_token",
        "video_id",
        "thumb",
        "next_page_token",
    )
    expected = [
        (1, 0, 200, "", None, "v", "small", "2"),
        (1, 1, 200, "", None, None, None, "2"),
    ]
    expected += [
        (request_id, -1, status, "6", *[None] * 4)
        for request_id, status in ((2, 400), (3, 403), (4, 500))
    ]
    assert_same_rows(
        run("answer_video_requests", video_pages=pages).select(*columns), expected
    )
