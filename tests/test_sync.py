"""Tests for the directory sync, checked against a sequential page-by-page reference implementation."""

import json
import random

import pytest

from hearthmap.operators.lifetimes import follow_pages
from hearthmap.operators.places import ADDED_COLUMN_DEFAULTS
from hearthmap.plans.directory import sync
from hearthmap.plans.directory.sync import sync_places_with_directory
from hearthmap.sources import schemas
from hearthmap.sources.layout import find_places
from hearthmap.sources.tables import Outputs, Table
from hearthmap.specs import load_spec_sql
from tests.support import (
    Landing,
    SimulatedCrash,
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
)

FILLER_ROWS = [(f"filler {i}", 1) for i in range(49)]


def page(request_id, *entries, zip_code="1"):
    body = json.dumps(
        {"businesses": [{"name": name, "rating": rating} for name, rating in entries]}
    )
    search_key = {"zip": zip_code, "categories": "gyms"}
    return {
        "request_id": request_id,
        "fetched_at": at(),
        "status": 200,
        "body": body,
        **search_key,
    }


def place(place_id, name, zip_code="1"):
    return {"id": place_id, "name": name, "zip": zip_code, "category": "Gym"}


class DirectoryFixture(Landing):
    def __init__(self, spark, root, places=()):
        zip_areas = [
            {"zip": zip_code, "market": "A", "mapped": True} for zip_code in "123"
        ]
        category_groups = [{"category": "Gym", "aliases": "gyms"}]
        super().__init__(
            root,
            ["business_pages"],
            zip_areas=zip_areas,
            category_groups=category_groups,
            places=places,
        )
        self.spark = spark

    def sync(self, *pages, **options):
        self.land("business_pages", pages)
        return validate_and_drop_ids(
            sync_places_with_directory(self.spark, self.folder, self.output, **options)
        )

    def table(self, name):
        return Outputs(self.spark, self.output).table(name)


def validate_and_drop_ids(result_df):
    """Assert that ids are unique, non-null and unchanged for stored places, then return the rows without them."""
    rows = collect_sorted_rows(result_df)
    assert len({row[0] for row in rows} - {None}) == len(rows)
    assert all(row[1] in (None, row[0]) for row in rows)
    return [row[1:] for row in rows]


def simulate_sync(places, pages):
    state = [
        {**row, "rating": None, "added_by": None, "retired_by": None, "misses": 0}
        for row in places
    ]
    for request in pages:
        entries, request_id = (
            json.loads(request["body"])["businesses"],
            request["request_id"],
        )
        active_rows = [
            row
            for row in state
            if row["zip"] == request["zip"] and row["retired_by"] is None
        ]
        for row in active_rows:
            is_missing = len(entries) < 50 and row["name"] not in [
                None,
                *(entry["name"] for entry in entries),
            ]
            row["misses"] = row["misses"] + 1 if is_missing else 0
            row["retired_by"] = request_id if row["misses"] == 2 else None
        seen_names = {None, *(row["name"] for row in active_rows)}
        for entry in entries:
            if entry["name"] not in seen_names and entry["rating"] >= 4:
                seen_names.add(entry["name"])
                new_place = place(None, entry["name"], request["zip"])
                state.append(
                    {
                        **new_place,
                        "rating": entry["rating"],
                        "added_by": request_id,
                        "retired_by": None,
                        "misses": 0,
                    }
                )
    return [tuple(row.values())[:-1] for row in state]


def assert_equal_unordered(rows, expected):
    assert sorted(rows, key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def history():
    rng = random.Random(0)
    names = [*"abcdeA", "", None]
    places = [
        place(i * 7 - 20, rng.choice(names), rng.choice("1124")) for i in range(25)
    ]
    pages = []
    for request_id in range(-30, 120):
        entries = [
            (rng.choice(names), rng.choice([3.0, 4.0, 4.5]))
            for _ in range(rng.randrange(6))
        ]
        pages.append(
            page(
                request_id,
                *entries,
                *FILLER_ROWS * (rng.random() < 0.2),
                zip_code=rng.choice("1123"),
            )
        )
    return places, pages


def test_single_run_matches_spec_sql(spark, data_dir):
    result_df = sync_places_with_directory(spark, data_dir)
    expected = run_sql(
        load_spec_sql(sync_places_with_directory, "place_lifetimes"), data_dir
    )
    assert result_df.columns == ["id", *expected.column_names] and len(
        validate_and_drop_ids(result_df)
    ) == len(expected)
    assert_same_rows(result_df.drop("id"), expected)
    assert (
        result_df.selectExpr(
            "min(if(stored_id IS NULL, id, NULL)) <= max(stored_id)"
        ).first()[0]
        is not True
    )


def test_insert_and_retire_rules_at_boundary_values(spark, tmp_path):
    directory = DirectoryFixture(
        spark,
        tmp_path,
        [place(1, "old"), place(2, "old"), place(3, None), place(4, "poor")],
    )
    pages = [
        page(1, ("new", 3.9), ("new", 4), ("new", 5), (None, 5)),
        page(2, *FILLER_ROWS, ("OLD", 1)),
        page(3, ("poor", 1)),
        {**page(4), "body": "{}"},
        {**page(5), "status": 500},
        page(6, *FILLER_ROWS),
        page(7, ("old", 4.5), ("poor", 1)),
    ]
    expected = [
        (1, "old", None, None, 6),
        (2, "old", None, None, 6),
        (3, None, None, None, None),
    ]
    expected += [
        (4, "poor", None, None, None),
        (None, "new", 4.0, 1, 6),
        (None, "old", 4.5, 7, None),
    ]
    assert_equal_unordered(
        [row[:2] + row[4:] for row in directory.sync(*pages, pages[2])], expected
    )


def test_result_is_unaffected_by_batching_crashes_and_replays(
    spark, tmp_path, stop_after, history
):
    places, pages = history
    directory = DirectoryFixture(spark, tmp_path, places)
    for writes, batch in ((4, pages[:31]), (3, pages[31:60]), (3, pages[55:90])):
        with stop_after(writes), pytest.raises(SimulatedCrash):
            directory.sync(*batch)
    expected = simulate_sync(places, pages)
    assert_equal_unordered(directory.sync(*pages[90:]), expected)
    files_before = list_data_files(directory.output)
    assert_equal_unordered(directory.sync(*pages[:9]), expected)
    assert list_data_files(directory.output) == files_before
    active_df = directory.table("places").read()
    retired_df = directory.table("retired_places").read()
    assert (
        active_df.columns
        == schemas.columns(schemas.PLACES_SCHEMA)
        == retired_df.columns[:-1]
    )
    assert_same_rows(
        active_df.select("name", "zip"),
        [row[1:3] for row in expected if row[-1] is None],
    )
    assert_same_rows(
        retired_df.select("name", "retired_by"),
        [(r[1], r[-1]) for r in expected if r[-1] is not None],
    )


def test_search_exceeding_task_row_limit_matches_reference(
    spark, tmp_path, monkeypatch, many_tasks, history
):
    monkeypatch.setattr(
        sync, "follow_pages", lambda *args: follow_pages(*args, task_rows=15)
    )
    assert_equal_unordered(
        DirectoryFixture(spark, tmp_path, history[0]).sync(*history[1]),
        simulate_sync(*history),
    )


def test_handles_external_inserts_and_max_id_deletion_between_syncs(spark, tmp_path):
    directory = DirectoryFixture(spark, tmp_path, [place(1, "early")])
    directory.sync(page(1, ("found", 5)))
    places_table = directory.table("places")
    max_id = places_table.read().filter("name = 'found'").first().id
    late_df = make_df(
        spark,
        "id bigint, name string, zip string, category string",
        [(max_id + 1, "late", "1", "Gym")],
    )
    places_table.append(
        late_df.union(
            late_df.selectExpr("id + 1000000000", "'removed'", "zip", "category")
        )
    )
    places_table.replace(places_table.read().filter("name IN ('early', 'late')"))
    lifetimes_by_name = {
        row[1]: row[-2:] for row in directory.sync(page(2, ("found", 5)))
    }
    assert lifetimes_by_name == {
        "early": (None, 2),
        "late": (None, None),
        "found": (2, None),
    }
    assert (
        directory.table("places").read().filter("name = 'found'").first().id
        > max_id + 10**9
    )


def test_legacy_table_migration_is_zero_copy_and_lookups_avoid_full_scans(
    spark, tmp_path
):
    directory = DirectoryFixture(spark, tmp_path)
    columns = (
        "string(id) AS name",
        "string(id % 500) AS zip",
        "if(id % 11 = 0, 'Gym', chr(97 + id % 11)) AS category",
    )
    spark.range(40_000).selectExpr("id", *columns).write.parquet(
        f"{directory.folder}/shops.parquet"
    )
    legacy_files = list_data_files(directory.folder)
    migrated_table = Table(spark, f"{tmp_path}/taken")
    migrated_table.take_over(
        Table(spark, f"{directory.folder}/shops"), ADDED_COLUMN_DEFAULTS
    )
    assert_same_rows(
        migrated_table.read(schemas.PLACES_SCHEMA).groupBy("market", "chain").count(),
        [("CA", None, 40_000)],
    )
    assert list_data_files(tmp_path) == legacy_files

    for request_id in (1, 2):
        directory.sync(page(request_id, (f"new {request_id}", 5)), old_table="shops")
        for column, value in (("category", "Gym"), ("zip", "1"), ("market", "A")):
            places_table = directory.table("places")
            expected_count = places_table.read().filter(f"{column} = '{value}'").count()
            spark.sparkContext.setJobGroup(f"{column} after sync {request_id}", "")
            assert (
                len(find_places(places_table, column, value, ["id"]).collect())
                == expected_count
                > 0
            )
            assert (
                count_scanned_rows(spark, f"{column} after sync {request_id}") < 10_000
            )
            spark.sparkContext.setJobGroup("other", "")
    assert (
        directory.table("retired_places")
        .read(after_version=1)
        .filter("market = 'CA'")
        .count()
        == 8
    )
    assert list_data_files(directory.folder) == legacy_files


def count_sync_scanned_rows(spark, directory, pages, job_group):
    directory.land("business_pages", pages)
    spark.sparkContext.setJobGroup(job_group, "")
    sync_places_with_directory(spark, directory.folder, directory.output)
    spark.sparkContext.setJobGroup("other", "")
    return count_scanned_rows(spark, job_group)


def test_page_entries_of_small_searches_are_not_rescanned(spark, tmp_path):
    pages = [page(request_id, *FILLER_ROWS) for request_id in range(200)]
    assert count_sync_scanned_rows(
        spark, DirectoryFixture(spark, tmp_path), pages, "many sightings"
    ) < len(pages) * len(FILLER_ROWS)


def test_initial_sync_skips_scan_for_files_to_rewrite(spark, tmp_path):
    directory = DirectoryFixture(
        spark,
        tmp_path,
        [place(place_id, str(place_id), "2") for place_id in range(1000)],
    )
    assert (
        count_sync_scanned_rows(
            spark, directory, [page(1, ("new", 5)), page(2, ("new", 5))], "first sync"
        )
        < 8500
    )


def test_handles_null_keys_duplicate_names_and_empty_pages(spark, tmp_path):
    stored_places = [
        place(place_id, name)
        for place_id, name in enumerate(["twice", "twice", None, "", "poor"])
    ]
    stored_places.append(place(9, "lost", None))
    first_page = page(1, ("twice", 5), ("twice", 4), (None, 5), ("poor", 1))
    pages = [first_page, page(2), page(3), page(4, ("poor", 4), ("", 5))]
    assert_equal_unordered(
        DirectoryFixture(spark, tmp_path, stored_places).sync(*pages),
        simulate_sync(stored_places, pages),
    )
