"""Tests for physical plan properties that affect performance at scale."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthmap.operators.joins import (
    BROADCAST_BYTES,
    MAX_INLINE_ROWS,
    with_join_hint,
    containing,
    lookup,
    semi_join_on_column,
    cross_join_options,
)
from hearthmap.operators.keys import insert_ignore_duplicates
from hearthmap.plans.directory import requests
from hearthmap.plans.directory.requests import search_area_businesses
from hearthmap.plans.maps.pages import (
    badge_counts,
    homes_for_sale_panel,
    neighborhood_map,
)
from hearthmap.plans.nearby.amenities import home_amenity_counts
from hearthmap.plans.neighborhoods.profiles import zip_profiles
from hearthmap.plans.places.migration import market_category_counts
from hearthmap.plans.videos.pins import market_video_pins
from hearthmap.scratch import materialize, get_scratch_dir, short_lived_steps
from hearthmap.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
)


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    panel_plan = get_physical_plan(homes_for_sale_panel(spark, awkward_dir))
    assert (
        "EqualTo(mls_status,active)" in panel_plan
        and "GreaterThanOrEqual(price,750000)" in panel_plan
    )
    assert "struct<zip:string,market:string,category:string>" in get_physical_plan(
        market_category_counts(spark, awkward_dir)
    )


def test_page_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "row_number(), 500, Partial" in get_physical_plan(
        neighborhood_map(spark, awkward_dir)
    )


def test_valid_body_is_parsed_once(spark, awkward_dir):
    assert (
        get_physical_plan(market_video_pins(spark, awkward_dir)).count(
            "from_json(StructField(bodies,ArrayType(Struct"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [badge_counts, home_amenity_counts, search_area_businesses, zip_profiles]
)
def test_no_cross_join_python_udf_or_single_partition(spark, awkward_dir, job):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert not any(
        operator in plan
        for operator in (
            "Cartesian",
            "NestedLoop",
            "BatchEvalPython",
            "SinglePartition",
        )
    )


def test_skew_join_optimization_applies_between_two_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 4 > 0, 0, id % 100) AS key"
    )
    joined_df = lookup(
        skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("first")), "key"
    )
    result_df = joined_df.groupBy("key").agg(F.sum(col("id") - col("first")))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_only_small_inputs_are_broadcast_or_inlined(spark):
    df = spark.range(MAX_INLINE_ROWS + 1)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(df, with_join_hint(df, BROADCAST_BYTES), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(df, with_join_hint(df, BROADCAST_BYTES + 1), "id")
    )
    joined_df = cross_join_options(spark.range(2), df.toDF("option"))
    assert "Subquery" in get_physical_plan(joined_df) and joined_df.count() == 2 * (
        MAX_INLINE_ROWS + 1
    )


def test_options_above_broadcast_threshold_are_joined_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("hearthmap.operators.joins.BROADCAST_BYTES", 1000)
    options = [None, 0, *range(MAX_INLINE_ROWS)]
    joined_df = cross_join_options(
        spark.range(2), make_df(spark, "option int", zip(options))
    )
    assert not any(
        operator in get_physical_plan(joined_df)
        for operator in ("Subquery", "Broadcast", "Cartesian")
    )
    assert_same_rows(
        joined_df, [(row_id, option) for row_id in range(2) for option in options]
    )


def test_insert_shuffles_only_stored_keys_in_scope(spark, awkward_dir):
    places_df = Inputs(spark, awkward_dir)["places"]
    batch_df = make_df(spark, "name string, zip string, turn int", [("a", "01001", 1)])
    plan = get_physical_plan(
        insert_ignore_duplicates(
            places_df, batch_df, ["name", "zip"], ["turn"], scope=batch_df.select("zip")
        )
    )
    assert (
        plan.index("Exchange hashpartitioning(name")
        < plan.index("LeftSemi")
        < plan.index("FileScan")
    )


def test_name_ngrams_are_computed_only_for_businesses_near_a_request(
    spark, tmp_path, monkeypatch
):
    searched_dfs = []

    def spy_containing(df, *args, on):
        searched_dfs.append(df)
        return containing(df, *args, on)

    monkeypatch.setattr(requests, "containing", spy_containing)
    businesses = [
        {
            "business_id": n,
            "name": "Cafe",
            "coordinates": {"latitude": n, "longitude": 1},
        }
        for n in (1, 50)
    ]
    lookups = [{"request_id": 7, "name": "caf", "lat": "1", "lng": "1"}]
    result_df = requests.best_match_near(
        spark, write_inputs(tmp_path, businesses=businesses, business_pages=lookups)
    )
    assert collect_sorted_rows(result_df) == [
        (7, 1, "Cafe", 0)
    ] and collect_sorted_rows(searched_dfs[0].select("business_id")) == [(1,)]


def test_materialize_writes_to_scratch_dir(spark):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(scratch_dir) for file in files
    )


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_cleanup_deletes_only_files_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_steps(spark):
        files = materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )


@pytest.mark.parametrize("values", [3, MAX_INLINE_ROWS + 1])
def test_semi_join_is_inlined_as_filter_only_for_few_values(spark, values):
    filtered_df = semi_join_on_column(spark.range(1000), spark.range(values), "id")
    assert filtered_df.count() == values and (
        "Join" in get_physical_plan(filtered_df)
    ) == (values > MAX_INLINE_ROWS)
