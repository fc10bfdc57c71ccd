"""Tests that table writes and the listing refresh avoid redundant scans."""

import pytest

from hearthmap.plans.listings.refresh import refresh_listings
from hearthmap.sources.tables import Table
from tests.support import at, make_df, count_scanned_rows, write_inputs


@pytest.fixture
def rows_read(spark, request):
    """Return a function that runs an action and returns the number of rows it scanned."""

    def measure(action):
        spark.sparkContext.setJobGroup(request.node.name, "")
        action()
        spark.sparkContext.setJobGroup("other", "")
        return count_scanned_rows(spark, request.node.name)

    return measure


def test_write_tracks_highest_id_without_rescanning(spark, tmp_path, rows_read):
    spark.range(1000).write.parquet(f"{tmp_path}/delivered")
    source_df = spark.read.parquet(f"{tmp_path}/delivered")
    places = Table(spark, f"{tmp_path}/places")
    assert rows_read(lambda: places.replace(source_df)) == 1000
    assert Table(spark, places.root).highest_id() == 999


def test_highest_id_handles_empty_null_negative_and_duplicate_ids(spark, tmp_path):
    places = Table(spark, f"{tmp_path}/places")
    for ids, expected in (
        ([], 0),
        ([None], 0),
        ([-5], 0),
        ([7, None, 7], 7),
        ([3], 7),
        ([], 7),
    ):
        places.replace(
            make_df(spark, "id bigint", [(place_id,) for place_id in ids]).repartition(
                "id"
            )
        )
        assert Table(spark, places.root).highest_id() == expected


def test_refresh_counts_and_geocodes_feed_in_one_pass(spark, tmp_path, rows_read):
    zips = [{"zip": "1", "market": "A", "mapped": True}]
    feed = [
        {"feed_id": feed_id, "received_at": at(), "zip": "1", "address": "1 Oak St"}
        for feed_id in range(1000)
    ]
    pages = [
        {
            "request_id": 1,
            "fetched_at": at(),
            "q": "1 Oak St",
            "status": 200,
            "body": '[{"lat":"1","lon":"2"}]',
        }
    ]
    data_dir = write_inputs(
        tmp_path, zip_areas=zips, listing_feed=feed, geocode_pages=pages
    )
    # Allow four scans: the feed, its geocoded copy twice (misses and new rows), and the written table (highest id).
    assert rows_read(lambda: refresh_listings(spark, data_dir)) < 4500
