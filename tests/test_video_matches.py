"""Tests that listings are joined to videos without broadcasting either table."""

from hearthmap.plans.videos.search import listing_video_matches
from tests.support import get_physical_plan, write_inputs


def test_street_match_avoids_broadcast_join(spark, tmp_path):
    listings = [
        {"listing_id": n, "address": f"{n} Oak St, Town", "mls_status": "active"}
        for n in range(20)
    ]
    videos = [
        {"video_id": str(n), "title": f"Tour of {n} Oak St", "kind": "video"}
        for n in range(10, 30)
    ]
    matches_df = listing_video_matches(
        spark, write_inputs(tmp_path, home_listings=listings, video_catalog=videos)
    )
    assert sorted(matches_df.collect()) == [
        (n, str(n), f"{n} oak st") for n in range(10, 20)
    ]
    assert "BroadcastExchange" not in get_physical_plan(matches_df)
