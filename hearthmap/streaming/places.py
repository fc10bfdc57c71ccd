"""Streaming jobs that ingest new places and update their map clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from hearthmap.functions.geo import is_located
from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.operators.chains import with_key_flag
from hearthmap.operators.clusters import CELL_KEY, MAX_CLUSTER_ZOOM, with_cell
from hearthmap.operators.directory import (
    filter_min_rating,
    filter_ingest_pages,
    normalize_businesses,
)
from hearthmap.operators.keys import with_new_ids
from hearthmap.operators.markets import filter_zip_scope
from hearthmap.operators.places import PLACE_KEY
from hearthmap.plans.directory.ingest import ARRIVAL_ORDER, explode_businesses
from hearthmap.scratch import materialize
from hearthmap.sources import schemas
from hearthmap.sources.inputs import Inputs, scan_table
from hearthmap.sources.key_index import PartitionedKeyIndex
from hearthmap.sources.layout import ROWS_PER_KEY_PARTITION
from hearthmap.sources.responses import (
    business_answers,
    filter_failed_pages,
    deduplicate_pages,
)
from hearthmap.sources.tables import WriteLabel, Outputs, Table
from hearthmap.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream
from hearthmap.streaming.upserts import UpsertTable

STREAMED_PLACES_SCHEMA = (
    "name string, zip string, category string, market string, request_id bigint, lat double, lng double, "
    "rating double, yelp_url string, phone string, address string"
)
CELLS_SCHEMA = (
    "market string, zoom int, cell_x bigint, cell_y bigint, point_count bigint, key_count bigint, "
    "lat double, lng double"
)

# Writer name under which the cells table records the last processed version and highest ID of ``places``.
COMMITTED_PLACES = "committed places"


def stream_ingest_places(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
    folder_rows: int = ROWS_PER_KEY_PARTITION,
) -> DataFrame:
    """Append businesses that meet the minimum rating to ``places``, and return all rows added by the stream.

    Deduplication keeps the first arrival per key, and keys never expire. The ``place_keys`` index is partitioned by
    zip with about ``folder_rows`` rows per partition, and each micro-batch reads only the partitions for its zips.
    Also maintains ``streamed_places`` (a log of the added rows), ``failed_stream_pages`` and ``nameless_entries``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    places_table = outputs.seeded("places", inputs.spread("places"))
    key_index = PartitionedKeyIndex(
        outputs.table("place_keys"), places_table, PLACE_KEY, "zip", folder_rows
    )
    failed_table, nameless_table, streamed_table = map(
        outputs.table, ("failed_stream_pages", "nameless_entries", "streamed_places")
    )

    def process_batch(pages_df: DataFrame, label: WriteLabel) -> None:
        if places_table.has_label(label):
            return
        for table in (places_table, failed_table, nameless_table, streamed_table):
            table.compact()
        ingest_pages_df = filter_ingest_pages(
            pages_df, inputs["zip_areas"], inputs["category_groups"]
        )
        responses_df = materialize(deduplicate_pages(business_answers(ingest_pages_df)))
        businesses_df = filter_min_rating(explode_businesses(responses_df))
        failed_table.append(filter_failed_pages(responses_df), label)
        nameless_table.append(businesses_df.filter("name IS NULL"), label)

        new_businesses_df = key_index.first_claims(
            businesses_df.filter("name IS NOT NULL"), ARRIVAL_ORDER, scope=responses_df
        )
        new_places_df = materialize(
            normalize_businesses(
                with_new_ids(
                    new_businesses_df, "id", places_table.highest_id(), PLACE_KEY
                ),
                links,
            )
        )
        streamed_table.append(
            new_places_df.select(schemas.columns(STREAMED_PLACES_SCHEMA)), label
        )
        places_table.append(
            new_places_df.select(schemas.columns(schemas.PLACES_SCHEMA)), label
        )

    run_stream(
        inputs.stream("business_pages", pace.files_per_batch),
        outputs,
        "places",
        process_batch,
        pace,
    )
    return streamed_table.read(STREAMED_PLACES_SCHEMA)


def stream_cluster_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    folder_rows: int = ROWS_PER_KEY_PARTITION,
) -> DataFrame:
    """Maintain ``cluster_cells``, the grid clusters for each market's initial map view, as places are added.

    Consumes both new files in ``places.parquet`` and rows that jobs commit to the ``places`` table.
    Rewriting that table does not double-count places, and deleted places remain counted. Cells are partitioned
    by market with about ``folder_rows`` rows per partition, and each micro-batch reads only the partitions it needs.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    cells_table = UpsertTable(
        outputs.table("cluster_cells"),
        CELL_KEY,
        CELLS_SCHEMA,
        filed_by="market",
        folder_rows=folder_rows,
    )

    def process_batch(batch_df: DataFrame, label: WriteLabel) -> None:
        if not batch_df.isEmpty():
            _add_to_cells(cells_table, batch_df, inputs, label)
        _add_committed_places(cells_table, inputs)

    places_df = inputs.stream("places", pace.files_per_batch)
    # Table commits add no files to the source. This heartbeat, whose rows are all dropped, forces a batch per trigger.
    heartbeat_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .selectExpr("value AS id")
    )
    run_stream(
        places_df.unionByName(heartbeat_df.filter("id < 0"), True),
        outputs,
        "cluster_cells",
        process_batch,
        pace,
    )
    _add_committed_places(cells_table, inputs)
    return cells_table.read()


def _add_committed_places(cells_table: UpsertTable, inputs: Inputs) -> None:
    """Add newly committed places to the cell counts. New places have IDs above the previous high-water mark."""
    places_table = Table(inputs.spark, f"{inputs.folder}/places")
    last_version, last_max_id = map(
        int, (cells_table.table.last_step(COMMITTED_PLACES) or "0 0").split()
    )
    if places_table.version == last_version:
        return
    committed_df = places_table.read(schemas.PLACES_SCHEMA, after_version=last_version)
    if last_version:
        new_places_df = committed_df.filter(col("id") > last_max_id)
    else:
        new_places_df = committed_df.join(
            scan_table(inputs.spark, f"{places_table.root}.parquet", "id bigint"),
            "id",
            "left_anti",
        )
    _add_to_cells(
        cells_table,
        new_places_df,
        inputs,
        WriteLabel(
            COMMITTED_PLACES, f"{places_table.version} {places_table.highest_id()}"
        ),
    )


def _add_to_cells(
    cells_table: UpsertTable, places_df: DataFrame, inputs: Inputs, label: WriteLabel
) -> None:
    """Merge places into the cell aggregates. The joins run as a batch query so Spark can split a skewed zip."""

    def merge_cells(partial_cells_df: DataFrame) -> DataFrame:
        weighted_means = (
            expr(f"sum({axis} * point_count) / sum(point_count) AS {axis}")
            for axis in ("lat", "lng")
        )
        return partial_cells_df.groupBy(*CELL_KEY).agg(
            *(F.sum(name).alias(name) for name in ("point_count", "key_count")),
            *weighted_means,
        )

    visible_df = with_key_flag(
        filter_zip_scope(places_df.filter(is_located()), inputs["zip_areas"]),
        inputs["markets"],
        "zoom",
    )
    points_df = with_cell(visible_df, least("zoom", lit(MAX_CLUSTER_ZOOM)))
    updates_df = merge_cells(
        points_df.withColumns(
            {"point_count": lit(1), "key_count": col("is_key").cast("int")}
        )
    )
    if cells_table.table.exists():
        updates_df = materialize(updates_df)
        updates_df = materialize(
            merge_cells(updates_df.unionByName(cells_table.read(updates_df)))
        )
    cells_table.upsert(updates_df, label=label)
