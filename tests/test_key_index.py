"""Tests for incremental index maintenance after each type of write, and for file skipping on lookups."""

import pyarrow.parquet as pq
import pytest

from hearthmap.operators.directory import SEARCH_KEY
from hearthmap.plans.directory.fallback import answer_failed_searches
from hearthmap.sources import key_index
from hearthmap.sources.key_index import (
    BucketedKeyIndex,
    PartitionedKeyIndex,
    FileSkippingIndex,
)
from hearthmap.sources.rewrites import rewrite_files
from hearthmap.sources.tables import Outputs, Table
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    collect_plan_nodes,
    write_inputs,
)

ROW_SCHEMA = "id bigint, zip string, category string"


def remove(table, condition):
    stored_df = table.read(ROW_SCHEMA)
    rewrite_files(
        table,
        stored_df,
        lambda df: df.filter(condition),
        lambda df: df.filter(f"NOT ({condition})"),
    )


@pytest.mark.parametrize("kind", [PartitionedKeyIndex, BucketedKeyIndex])
def test_key_can_be_reinserted_after_its_last_row_is_deleted(
    spark, tmp_path, monkeypatch, kind
):
    def make_places(start, end, num_files=1):
        return spark.range(start, end, 1, num_files).selectExpr(
            "id", "string(id % 90) AS zip", "'Gym' AS category"
        )

    def get_insertable_zips():
        batch_df = make_places(0, 90)
        insertable_df = index.first_claims(
            batch_df, ["id"], *[batch_df] * (kind is PartitionedKeyIndex)
        )
        return sorted(row.id for row in insertable_df.collect())

    monkeypatch.setattr("hearthmap.sources.tables.MERGED_AT_ONCE", 2)
    outputs = Outputs(spark, f"{tmp_path}/a folder")
    places = outputs.table("places")
    keys = outputs.table("keys")
    make_places(0, 100, num_files=10).write.parquet(f"{outputs.folder}/old.parquet")
    places.take_over(Table(spark, f"{outputs.folder}/old"), {})
    index = kind(keys, places, SEARCH_KEY, "zip" if kind is PartitionedKeyIndex else 2)
    index.catch_up()
    (initial_dir,) = keys.folders()

    # Zip 5 stays in the index because it has a second row (id 95).
    remove(places, "id IN (5, 15)")
    assert get_insertable_zips() == [15]
    added_row_count = sum(
        pq.read_metadata(file).num_rows for file in list_data_files(keys.folders()[-1])
    )
    assert keys.folders()[0] == initial_dir and added_row_count == 18

    places.append(make_places(105, 106))
    assert get_insertable_zips() == []
    places.append(make_places(106, 107))
    places.compact()
    remove(places, "id IN (95, 105, 106)")
    assert get_insertable_zips() == [5, 15] and keys.folders()[0] == initial_dir

    places.replace(make_places(2, 90))
    assert get_insertable_zips() == [0, 1] and initial_dir not in keys.folders()


def test_multi_zip_lookup_scans_only_matching_files(spark, tmp_path, monkeypatch):
    outputs = Outputs(spark, str(tmp_path))
    columns = (
        "id",
        "string(id DIV 4) AS zip",
        "if(id % 2 = 0, 'Gym', 'Coffee') AS category",
    )
    places = outputs.seeded(
        "places", spark.range(0, 20_000, 1, 20).selectExpr(*columns)
    )
    index = FileSkippingIndex(outputs.table("files"), places, SEARCH_KEY, "zip")
    lookup_keys = [
        *((str(number), "Gym") for number in [*range(150), *range(4850, 5000), 7]),
        ("2500", None),
        ("x", "Gym"),
    ]
    keys_df = make_df(spark, "zip string, category string", lookup_keys)
    expected = [
        (n, str(n // 4), "Gym")
        for n in range(0, 20_000, 2)
        if (str(n // 4), "Gym") in lookup_keys
    ]

    result_df = index.find(keys_df, ROW_SCHEMA)
    scans = (
        node
        for node in collect_plan_nodes(result_df)
        if node.nodeName().startswith("Scan parquet")
    )
    (scan,) = (node for node in scans if "id" in node.requiredSchema().fieldNames())
    assert scan.metrics().apply("numFiles").value() == 2
    assert_same_rows(result_df, expected)

    remove(places, "id = 0")
    assert_same_rows(index.find(keys_df, ROW_SCHEMA), expected[1:])
    monkeypatch.setattr(key_index, "MOST_LISTED_FILES", 1)
    assert_same_rows(index.find(keys_df, ROW_SCHEMA), expected[1:])


def test_failed_searches_fall_back_to_top_rated_places_and_rerun_writes_nothing(
    spark, tmp_path
):
    ratings = [
        ("Gym", 4.0),
        ("Coffee", 4.5),
        ("Gym", 4.5),
        ("Gym", 3.5),
        ("Gym", 5.5),
        ("Gym", float("nan")),
    ]
    places = [
        {"id": n, "zip": "1", "category": category, "rating": rating}
        for n, (category, rating) in enumerate(ratings)
    ]
    search = {"fetched_at": at(), "zip": "1", "categories": "yoga,tea"}
    data_dir = write_inputs(
        tmp_path,
        category_groups=[
            {"category": "Gym", "aliases": "gyms,yoga"},
            {"category": "Coffee", "aliases": "tea"},
        ],
        places=[*places, {"id": 9, "zip": "2", "category": "Gym", "rating": 5.0}],
        business_pages=[
            *[{**search, "request_id": 1, "status": 429}] * 2,
            {**search, "request_id": 2, "categories": "gyms,yoga", "rating": "4.5"},
            {**search, "request_id": 3, "status": 200},
            {**search, "request_id": 4, "status": 500, "zip": "", "name": "Gym"},
        ],
    )
    expected = [(1, 1, 1), (1, 2, 2), (1, 3, 0), (2, 1, 2)]
    assert_same_rows(
        answer_failed_searches(spark, data_dir, data_dir).select(
            "request_id", "rank", "id"
        ),
        expected,
    )
    files_before_rerun = list_data_files(data_dir)
    assert_same_rows(
        answer_failed_searches(spark, data_dir, data_dir).select(
            "request_id", "rank", "id"
        ),
        expected,
    )
    assert list_data_files(data_dir) == files_before_rerun
