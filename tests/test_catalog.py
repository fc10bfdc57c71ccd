"""Tests for migrating a table in the Spark catalog."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from hearthmap.plans.places.migration import migrate_catalog_table
from hearthmap.sources.catalog import register_external_table, rename_table
from tests.support import assert_same_rows, list_data_files, make_df, write_inputs


@pytest.fixture
def shops(spark, tmp_path):
    """Write a legacy table partitioned by category.

    Return the data directory and the old and new table names, both in an isolated database.
    """
    database = f"site_{uuid.uuid4().hex}"
    input_dir = write_inputs(tmp_path, zip_areas=[{"zip": "85001", "market": "AZ"}])
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/database'")
    rows = [(1, "a", "85001", "Elvo", "Gym"), (2, "a", "02134", None, "Tea")]
    legacy_df = make_df(
        spark, "id bigint, name string, zip string, CHAIN string, category string", rows
    )
    legacy_df.write.parquet(f"{input_dir}/shops.parquet", partitionBy="category")
    return input_dir, f"{database}.shops", f"{database}.places"


@pytest.mark.parametrize("steps_done", [0, 1, 2])
def test_migration_is_metadata_only_and_idempotent(spark, shops, steps_done):
    input_dir, old_table, new_table = shops
    files_before = list_data_files(input_dir)
    if steps_done > 0:
        register_external_table(spark, old_table, f"{input_dir}/shops.parquet")
    if steps_done > 1:
        rename_table(spark, old_table, new_table)
    expected = [
        (1, "a", "85001", "Gym", "CA", "Elvo", None, "AZ"),
        (2, "a", "02134", "Tea", "CA", None, None, "CA"),
    ]
    for _ in range(2):
        assert_same_rows(migrate_catalog_table(spark, *shops), expected)
        assert spark.table(new_table).columns == [
            "id",
            "name",
            "zip",
            "CHAIN",
            "market",
            "redfin_url",
            "category",
        ]
        assert list_data_files(
            input_dir
        ) == files_before and not spark.catalog.tableExists(old_table)


def test_inserts_use_column_default_unless_value_is_specified(spark, shops):
    migrate_catalog_table(spark, *shops)
    spark.sql(f"INSERT INTO {shops[2]} (id, category) VALUES (3, 'Gym')")
    spark.sql(
        f"INSERT INTO {shops[2]} (id, market, category) VALUES (4, NULL, 'Gym'), (5, 'AZ', 'Gym')"
    )
    markets = migrate_catalog_table(spark, *shops).select("id", "market")
    assert_same_rows(markets, [(1, "CA"), (2, "CA"), (3, "CA"), (4, None), (5, "AZ")])


def test_migration_does_not_overwrite_existing_target_table(spark, shops):
    input_dir, old_table, new_table = shops
    register_external_table(spark, old_table, f"{input_dir}/shops.parquet")
    spark.range(1).write.saveAsTable(new_table)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        migrate_catalog_table(spark, *shops)
    assert spark.table(new_table).columns == ["id"]
