"""Tests that tile export partitioning adapts to the number of places and that every tile can be read back."""

import json

from hearthmap.plans.maps.exports import export_map_tiles
from hearthmap.sources.exports import Export
from hearthmap.sources.geojson import export_tiles, read_tile
from hearthmap.sources.tables import Outputs
from tests.support import assert_matches_spec, count_scanned_rows, write_inputs


def make_places_in_tile(spark, count, tile_x_expr):
    """Create places in the top tile row of zoom 11, where a cell is eight tiles wide."""
    constant_columns = ("1D AS lng", "1D AS lat", "'Shop' AS name", "'Gym' AS category")
    return spark.range(count).selectExpr(
        "id",
        "11 AS zoom",
        f"{tile_x_expr} AS tile_x",
        "0L AS tile_y",
        *constant_columns,
    )


def read_tile_ids(export, tile_x):
    return sorted(
        json.loads(row.feature)["properties"]["id"]
        for row in read_tile(export, 11, tile_x, 0).collect()
    )


def test_sparse_places_share_a_partition(spark, tmp_path):
    places = [
        {"id": n, "lat": 1.0 + 4 * (n // 5), "lng": 1.0 + 4 * (n % 5)}
        for n in range(25)
    ]
    input_dir = write_inputs(tmp_path / "in", places=places)
    assert_matches_spec(
        export_map_tiles(spark, input_dir, str(tmp_path)), export_map_tiles, input_dir
    )
    assert len(list(tmp_path.glob("place_tiles/zoom=*/region=*"))) == 4


def test_oversized_region_is_split_without_splitting_tiles(spark, tmp_path):
    export = Export(Outputs(spark, str(tmp_path)), "tiles")
    for count, expected_regions in ((3, {"0_0_32"}), (9, {"0_0", "16_0_16"})):
        export_tiles(
            make_places_in_tile(spark, count, "if(id = 0, 200L, 3L)"),
            export,
            region_places=4,
        )
        assert {
            path.name.removeprefix("region=")
            for path in tmp_path.glob("tiles/zoom=11/*")
        } == expected_regions
        assert (
            read_tile_ids(export, 200),
            read_tile_ids(export, 3),
            read_tile_ids(export, 9),
        ) == ([0], list(range(1, count)), [])


def test_read_tile_avoids_full_scan_of_wide_region(spark, tmp_path):
    export = Export(Outputs(spark, str(tmp_path)), "tiles")
    export_tiles(make_places_in_tile(spark, 20_000, "id % 250"), export)
    spark.sparkContext.setJobGroup("one tile", "in a wide region")
    assert read_tile_ids(export, 77) == list(range(77, 20_000, 250))
    assert count_scanned_rows(spark, "one tile") <= 2000
