"""Integration tests for jobs that run in sequence and share one directory for input and output."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthmap.jobs import discover_jobs
from hearthmap.sources import schemas
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.listing_files import write_listing_seed
from hearthmap.sources.tables import Outputs
from tests.support import (
    Landing,
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
)

POINT = {"latitude": 10.0, "longitude": 10.0}


class SiteFixture(Landing):
    """A market seeded with one search, a duplicated place, a catalog business and a geocoded feed listing."""

    def __init__(self, spark, root):
        place = {"name": "old", "zip": "1", "category": "Gym", "lat": 10.0, "lng": 10.0}
        hit = {
            "request_id": 1,
            "fetched_at": at(),
            "q": "1 Oak St",
            "status": 200,
            "body": '[{"lat":"9","lon":"9"}]',
        }
        super().__init__(
            root,
            ["business_pages"],
            markets=[
                {"market": "A", "zoom": 12.0, "key_chains": []},
                {"market": "B", "zoom": 1.0, "key_chains": []},
            ],
            zip_areas=[{"zip": "1", "market": "A", "mapped": True, "city": "Town"}],
            category_groups=[{"category": "Gym", "aliases": "gyms"}],
            places=[{"id": 1, **place}, {"id": 2, **place}],
            businesses=[
                {
                    "business_id": 1,
                    "name": "listed",
                    "zip": "1",
                    "aliases": ["gyms"],
                    "rating": 5,
                    "coordinates": POINT,
                }
            ],
            listing_feed=[
                {
                    "feed_id": 1,
                    "received_at": at(),
                    "zip": "1",
                    "address": "1 Oak St",
                    "price": 800_000,
                }
            ],
            geocode_pages=[hit, {**hit, "request_id": 2, "status": 500}],
        )
        self.spark = spark
        self.offer("first")

    def offer(self, *names):
        body = json.dumps(
            {
                "businesses": [
                    {"name": name, "rating": 5, "coordinates": POINT} for name in names
                ]
            }
        )
        search = {"zip": "1", "categories": "gyms", "status": 200}
        self.land(
            "business_pages",
            [{"request_id": self.files, "fetched_at": at(), "body": body, **search}],
        )

    def __call__(self, job):
        return discover_jobs()[job](self.spark, self.folder, self.folder)

    def table(self, name):
        return Outputs(self.spark, self.folder).table(name).read()

    def names(self):
        places = collect_sorted_rows(
            Inputs(self.spark, self.folder)["places"].select("id", "name")
        )
        assert len(dict(places)) == len(places)
        return sorted(str(name) for _, name in places)


@pytest.fixture
def site(spark, tmp_path):
    return SiteFixture(spark, tmp_path)


def test_migration_preserves_ingested_places(site):
    for ingest_job, expected_count in (
        ("ingest_places_from_pages", 3),
        ("ingest_places_from_catalog", 4),
    ):
        site(ingest_job)
        assert (
            site("migrate_places").filter("market = 'A'").count()
            == len(site.names())
            == expected_count
        )


def test_populate_rerun_ingests_new_pages_and_reconciles_counts(site):
    for _ in range(2):
        assert_same_rows(site("migrate_and_populate"), [("A", "Gym", 2, 1, 1, 2)])
    site.offer("first", "second")
    assert_same_rows(site("migrate_and_populate"), [("A", "Gym", 2, 0, 1, 3)])
    site("ingest_places_from_catalog")
    assert_same_rows(site("migrate_and_populate"), [("A", "Gym", 4, 0, 0, 4)])


def test_populate_preserves_places_ingested_between_crash_and_resume(site, stop_after):
    with stop_after(writes=2), pytest.raises(SimulatedCrash):
        site("migrate_and_populate")
    site("ingest_places_from_catalog")
    assert_same_rows(site("migrate_and_populate"), [("A", "Gym", 3, 1, 1, 3)])
    assert site.names() == ["first", "listed", "old"]


def test_stream_ingest_returns_only_rows_it_inserted(site):
    site("ingest_places_from_pages")
    site.offer("second")
    assert_same_rows(site("stream_ingest_places").select("name"), [("second",)])
    site("ingest_places_from_catalog")
    site("lookup_stored_places")
    site.offer("listed", "third")
    assert_same_rows(
        site("stream_ingest_places").select("name"), [("second",), ("third",)]
    )
    assert site.names() == ["first", "listed", "old", "old", "second", "third"]


def test_cluster_cells_track_committed_places_without_double_counting_rewrites(site):
    steps = [
        (),
        ("ingest_places_from_pages",),
        ("ingest_places_from_catalog", "lookup_stored_places"),
        (),
    ]
    for jobs in steps:
        for job in jobs:
            site(job)
        assert_same_rows(
            site("stream_cluster_cells").select("point_count", "lat"),
            [(len(site.names()), 10.0)],
        )


@pytest.mark.parametrize("is_committed", [True, False])
def test_ids_are_not_reused_after_max_id_is_deleted(site, is_committed):
    place = {"name": "old", "zip": "1", "category": "Gym", "lat": 10.0, "lng": 10.0}
    seed_table = make_arrow_table(
        [{"id": 1, **place}, {"id": 10**9, **place}], schemas.PLACES_SCHEMA
    )
    pq.write_table(seed_table, f"{site.folder}/places.parquet")
    if is_committed:
        site("lookup_stored_places")
    for job in (
        "stream_cluster_cells",
        "repair_duplicate_places",
        "ingest_places_from_pages",
    ):
        site(job)
    assert site.table("places").filter("name = 'first'").first().id > 10**9
    assert_same_rows(site("stream_cluster_cells").select("point_count"), [(3,)])


def test_key_indexes_reflect_inserts_and_deletes_by_other_jobs(site):
    assert_same_rows(site("ingest_places_by_index").select("name"), [("first",)])
    site.offer("second")
    site("stream_ingest_places")
    assert site("ingest_places_from_pages").isEmpty()
    Outputs(site.spark, site.folder).table("places").replace(
        site.table("places").filter("name = 'old'")
    )
    site.offer("first", "old")
    site("stream_ingest_places")
    assert_same_rows(site("ingest_places_from_pages").select("name"), [("second",)])
    assert site.names() == ["first", "old", "old", "second"]


def test_published_table_columns_match_declared_schema(site):
    jobs_by_table = {
        "places": [
            "stream_ingest_places",
            "ingest_places_from_catalog",
            "upsert_place_ratings",
        ]
        + ["repair_duplicate_places", "link_places_to_catalog"],
        "home_listings": [
            "merge_listing_feed",
            "locate_stored_listings",
            "refresh_listings",
        ],
    }
    for table_name, jobs in jobs_by_table.items():
        for job in jobs:
            site(job)
            assert site.table(table_name).columns == schemas.columns(
                schemas.SCHEMAS_BY_TABLE[table_name]
            ), job


def test_merged_listing_is_enriched_with_coordinates_and_city(site):
    site("merge_listing_feed")
    for outcome in ("geocoded", "kept"):
        assert_same_rows(
            site("locate_stored_listings").select("lat", "city", "outcome"),
            [(9.0, "Town", outcome)],
        )


def test_drop_files_replace_listings_and_redelivery_is_idempotent(spark, site):
    def deliver_and_refresh(drop_name, file_format, feed_id, price):
        row = (
            feed_id,
            at(days=feed_id),
            "1 oak  ST",
            price,
            None,
            None,
            None,
            "1",
            None,
        )
        drop_dir = f"{site.folder}/listing_drops/{drop_name}"
        write_listing_seed(
            make_df(spark, schemas.LISTING_FEED_SCHEMA, [row]), drop_dir, file_format
        )
        return site("refresh_listings_from_files").select(
            "listing_id", "feed_id", "price"
        )

    assert_same_rows(deliver_and_refresh("monday", "csv", 7, 100), [(None, 7, 100)])
    assert_same_rows(deliver_and_refresh("tuesday", "json", 8, 90), [(None, 8, 90)])
    rows_before = collect_sorted_rows(site.table("home_listings"))
    assert_same_rows(deliver_and_refresh("again", "csv", 8, 90), [(None, 8, 90)])
    assert collect_sorted_rows(site.table("home_listings")) == rows_before


def test_site_refresh_resumes_after_crashes_and_rerun_overwrites_bundles(
    site, stop_after
):
    site.offer(None)
    for writes in (3, 3, 2):
        with stop_after(writes), pytest.raises(SimulatedCrash):
            site("refresh_and_publish_site")
    assert_same_rows(
        site("refresh_and_publish_site"),
        [("A", 2, 4, True, 1, 0), ("B", 0, 0, True, 0, 0)],
    )
    assert_same_rows(
        site.table("failed_geocode_pages").select("request_id", "reason"),
        [(2, "http_error")],
    )

    site("ingest_places_from_catalog")
    site.offer("second")
    site("refresh_and_publish_site")
    files = Path(site.folder, "site", "market=A", "layer=places").glob("part-*")
    published = [
        json.loads(line)["properties"]["name"]
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(map(str, published)) == site.names() and {"listed", "second"} < set(
        published
    )
