"""Tests for jobs that maintain tables: persisted output, crash recovery and idempotency."""

import pytest

from hearthmap.jobs import discover_jobs
from hearthmap.operators.geocoding import GeocodeMissError, geocode_join
from hearthmap.operators.keys import (
    DuplicateKeyError,
    insert_ignore_duplicates,
    require_unique,
)
from hearthmap.operators.places import PLACE_KEY
from hearthmap.plans.directory.ingest import (
    ingest_places_from_catalog,
    ingest_places_from_pages,
    upsert_place_ratings,
)
from hearthmap.plans.listings.geocodes import locate_stored_listings
from hearthmap.plans.listings.refresh import (
    merge_listing_feed,
    purge_unmapped_listings,
    refresh_listings,
)
from hearthmap.plans.places.duplicates import (
    repair_duplicate_places,
    unique_key_violations,
)
from hearthmap.plans.places.migration import migrate_and_populate, migrate_places
from hearthmap.sources import schemas
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.tables import Outputs
from hearthmap.specs import load_spec_sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_spec,
    assert_same_rows,
    at,
    make_df,
    query,
    collect_sorted_rows,
    write_inputs,
)


def stored(spark, output_dir, table_name, schema=None):
    return (
        Outputs(spark, str(output_dir))
        .table(table_name)
        .read(schema or schemas.SCHEMAS_BY_TABLE[table_name])
    )


def assert_unique_ids(rows):
    assert rows.select(rows.columns[0]).dropna().distinct().count() == rows.count()


def test_insert_skips_existing_keys_and_null_keys_never_conflict(spark):
    target_df = make_df(spark, "id bigint, name string", [(7, "taken"), (9, None)])
    batch_df = make_df(
        spark,
        "turn int, name string",
        [(1, "taken"), (3, "new"), (2, "new"), (4, None), (5, None)],
    )
    inserted_df = insert_ignore_duplicates(target_df, batch_df, ["name"], ["turn"])
    assert_same_rows(
        inserted_df.selectExpr("turn", "name", "id > 9"),
        [(2, "new", True), (4, None, True), (5, None, True)],
    )
    assert_same_rows(
        inserted_df,
        insert_ignore_duplicates(
            target_df, batch_df.repartition(3), ["name"], ["turn"]
        ),
    )


@pytest.mark.parametrize(
    "ingest", [ingest_places_from_pages, ingest_places_from_catalog]
)
def test_ingest_preserves_existing_rows_and_is_idempotent_for_non_null_names(
    spark, awkward_dir, tmp_path, ingest
):
    before_df = Inputs(spark, awkward_dir)["places"]
    inserted_count = ingest(spark, awkward_dir, str(tmp_path)).count()
    after_df = stored(spark, tmp_path, "places")
    assert inserted_count > 0 and after_df.count() == before_df.count() + inserted_count
    assert_same_rows(after_df.join(before_df, "id", "left_semi"), before_df)
    assert (
        ingest(spark, awkward_dir, str(tmp_path)).filter("name IS NOT NULL").isEmpty()
    )
    assert_unique_ids(stored(spark, tmp_path, "places"))


def test_ingest_quarantines_failed_pages_and_can_infer_chains(
    spark, awkward_dir, tmp_path
):
    ingest_places_from_pages(spark, awkward_dir, str(tmp_path), infer_chains=True)
    from_clause = "FROM directory_pages JOIN ingest_searches USING (zip, categories)"
    failed_pages_sql = f"SELECT DISTINCT request_id, true {from_clause} WHERE NOT ok"
    quarantine_df = stored(
        spark, tmp_path, "failed_ingest_pages", "request_id bigint, reason string"
    )
    assert_same_rows(
        quarantine_df.selectExpr("request_id", "reason IS NOT NULL"),
        query(failed_pages_sql, awkward_dir),
    )
    inserted_df = stored(spark, tmp_path, "places").join(
        Inputs(spark, awkward_dir)["places"], "id", "left_anti"
    )
    assert ("Velvo Deli", "Elvo") in collect_sorted_rows(
        inserted_df.select("name", "chain")
    )


DUPLICATE_CANDIDATES_SQL = "FROM places WHERE name || zip || category IS NOT NULL"
SIDE_TABLES = {
    "failed_business_pages": (
        "flatten_business_pages",
        "request_id, reason",
        "SELECT request_id, CASE WHEN status IS NULL THEN 'no_answer' WHEN status BETWEEN 200 AND 299 "
        "THEN 'unreadable_body' ELSE 'http_error' END FROM directory_pages WHERE NOT ok",
    ),
    "business_replies": (
        "answer_business_requests",
        "request_id, explode(businesses.name)",
        "SELECT request_id, h.name FROM directory_hits h JOIN directory_requests USING (request_id) "
        "WHERE mode = 'lookup' OR mode = 'area' AND h.rating >= rating_min",
    ),
    "rejected_feed_rows": (
        "merge_listing_feed",
        "feed_id, reason",
        "SELECT DISTINCT feed_id, CASE WHEN zip IS NULL THEN 'no_zip' WHEN coalesce(address_key, '') = '' THEN "
        "'no_address' WHEN coalesce(price, 0) <= 0 THEN 'no_price' END AS why FROM keyed_feed WHERE why IS NOT NULL",
    ),
    "removed_places": (
        "migrate_and_populate",
        "id, kept_id",
        f"SELECT id, min(id) OVER (PARTITION BY name, zip, category) AS kept {DUPLICATE_CANDIDATES_SQL} QUALIFY id > kept",
    ),
    "key_violations": (
        "migrate_places",
        "name, zip, category, row_count",
        f"SELECT name, zip, category, count(*) {DUPLICATE_CANDIDATES_SQL} GROUP BY ALL HAVING count(*) > 1",
    ),
    "unlocated_listings": (
        "locate_stored_listings",
        "listing_id, outcome",
        f"SELECT listing_id, outcome FROM ({load_spec_sql(locate_stored_listings)}) "
        "WHERE outcome NOT IN ('kept', 'geocoded')",
    ),
}


def test_merged_hll_sketches_match_distinct_business_count(
    spark, awkward_dir, tmp_path
):
    discover_jobs()["approx_businesses_seen"](spark, awkward_dir, str(tmp_path))
    sketches_df = stored(spark, tmp_path, "weekly_business_sketches", "sketch binary")
    exact_count_sql = "SELECT count(DISTINCT url) FROM directory_hits JOIN zip_areas USING (zip) WHERE url <> ''"
    assert_same_rows(
        sketches_df.selectExpr("hll_sketch_estimate(hll_union_agg(sketch))"),
        query(exact_count_sql, awkward_dir),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert_place_ratings, "places"),
        (repair_duplicate_places, "places"),
        (migrate_places, "places"),
        (merge_listing_feed, "home_listings"),
        (purge_unmapped_listings, "home_listings"),
        (refresh_listings, "home_listings"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job, table):
    job(spark, awkward_dir, str(tmp_path))
    first_run_df = stored(spark, tmp_path, table)
    assert_unique_ids(first_run_df)
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(stored(spark, tmp_path, table), first_run_df)


def test_downstream_job_reads_upstream_output_from_shared_directory(spark, tmp_path):
    shared_dir = write_inputs(tmp_path, **generate_edge_case_tables())
    with pytest.raises(DuplicateKeyError):
        require_unique(Inputs(spark, shared_dir)["places"], PLACE_KEY)
    repair_duplicate_places(spark, shared_dir, shared_dir)
    assert unique_key_violations(spark, shared_dir).isEmpty()


def test_migration_adds_only_missing_columns(spark, tmp_path):
    shared_dir = write_inputs(tmp_path, zip_areas=[{"zip": "85001", "market": "AZ"}])
    legacy_rows = [
        (1, "a", "85001", "Elvo"),
        (2, "a", "02134", None),
        (3, "a", "02134", None),
    ]
    make_df(
        spark, "id bigint, name string, zip string, chain string", legacy_rows
    ).write.parquet(f"{shared_dir}/shops.parquet")
    migrated_df = migrate_places(spark, shared_dir, shared_dir, old_table="shops")
    expected = [
        (1, "AZ", "Elvo", None, False),
        (2, "CA", None, None, False),
        (3, "CA", None, None, False),
    ]
    assert_same_rows(
        migrated_df.select("id", "market", "chain", "category", "key_conflict"),
        expected,
    )
    assert_same_rows(
        stored(spark, shared_dir, "place_counts", "market string, place_count bigint"),
        [("AZ", 1), ("CA", 2)],
    )


def test_migration_recovers_from_crash_after_each_write(
    spark, awkward_dir, tmp_path, stop_after
):
    for writes in (1, 1, 1, 2):
        with stop_after(writes), pytest.raises(SimulatedCrash):
            migrate_and_populate(spark, awkward_dir, str(tmp_path))
        assert stored(spark, tmp_path, "places").isEmpty()
    assert_matches_spec(
        migrate_and_populate(spark, awkward_dir, str(tmp_path)),
        migrate_and_populate,
        awkward_dir,
    )
    assert_unique_ids(stored(spark, tmp_path, "places"))


@pytest.fixture
def two_markets(tmp_path):
    """Write inputs where market A has a geocoded listing and a zip with no feed rows, and market B has a geocode miss."""
    market_by_zip = {"a1": "A", "a2": "A", "b1": "B"}
    feed_rows = [
        ("1 Oak St, Town", "a1"),
        ("1 Oak St, Town", "b1"),
        ("9 Lost Ln", "b1"),
    ]
    return write_inputs(
        tmp_path,
        zip_areas=[
            {"zip": zip_code, "market": market, "mapped": True}
            for zip_code, market in market_by_zip.items()
        ],
        home_listings=[
            {"listing_id": n, "name": "old", "zip": z}
            for n, z in enumerate([*market_by_zip, None])
        ],
        listing_feed=[
            {"feed_id": n, "received_at": at(), "address": a, "zip": z}
            for n, (a, z) in enumerate(feed_rows)
        ],
        geocode_pages=[
            {
                "request_id": 1,
                "fetched_at": at(),
                "q": "1 OAK  st, town",
                "status": 200,
                "body": "[{}]",
            }
        ],
    )


def test_refresh_is_atomic_per_market(spark, two_markets):
    refreshed_df = refresh_listings(spark, two_markets, two_markets)
    assert_same_rows(
        refreshed_df.select("name", "zip"),
        [("1 Oak St", "a1"), ("old", "b1"), ("old", None)],
    )
    missed_df = stored(
        spark,
        two_markets,
        "missed_addresses",
        "market string, address string, outcome string",
    )
    assert_same_rows(missed_df, [("B", "9 Lost Ln", "not_asked")])


def test_interrupted_refresh_deletes_no_rows(spark, two_markets, stop_after):
    with stop_after(writes=1), pytest.raises(SimulatedCrash):
        refresh_listings(spark, two_markets, two_markets)
    assert (
        Inputs(spark, two_markets)["home_listings"].filter("name = 'old'").count() == 4
    )


def test_geocode_join_raises_on_miss_in_error_mode(spark, two_markets):
    inputs = Inputs(spark, two_markets)
    with pytest.raises(GeocodeMissError, match="9 Lost Ln"):
        geocode_join(inputs["listing_feed"], inputs["geocode_pages"], on_miss="error")
