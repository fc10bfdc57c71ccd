"""Tests for parsing API responses, reading drop files, and writing tables and exports."""

import json
from math import nan
from pathlib import Path

import pytest

from hearthmap.plans.listings.refresh import load_listing_files
from hearthmap.plans.maps.exports import (
    export_map_tiles,
    export_place_geojson,
    page_feature_collections,
)
from hearthmap.sources import schemas
from hearthmap.sources.exports import Export
from hearthmap.sources.geojson import read_tile
from hearthmap.sources.inputs import Inputs, scan_table
from hearthmap.sources.layout import find_places, write_lookup_layout
from hearthmap.sources.listing_files import read_listing_seed, write_listing_seed
from hearthmap.sources.responses import (
    business_answers,
    geocode_answers,
    read_geocode_hits,
    video_answers,
)
from hearthmap.sources.tables import (
    MERGED_AT_ONCE,
    ConcurrentWriteError,
    WriteLabel,
    Outputs,
    Table,
)
from hearthmap.streaming.upserts import UpsertTable
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    query,
    collect_sorted_rows,
    count_scanned_rows,
)

NUMBERS_SCHEMA = "n int, text string"


def test_valid_page_requires_success_status_and_well_formed_json_object(spark):
    # The malformed bodies are synthetic.
    expected = [
        (200, '{"businesses": [{"rating": 4, "extra": [1]}]}', None, [4.0]),
        (204, " {} ", None, None),
        (200, '{"businesses": [{"rating": "high"}, {"rating": 5}]}', None, [None, 5.0]),
        (429, '{"businesses": [{"rating": 4}]}', "http_error", None),
        (None, '{"businesses": []}', "no_answer", None),
        (200, '{"businesses": [{"rating": 4}, {"rat', "unreadable_body", None),
        (200, '{"businesses": [{"rating": 4,}]}', "unreadable_body", None),
        (200, '{"businesses": [{"rating": NaN}]}', "unreadable_body", None),
        (200, '{"businesses": []} and more', "unreadable_body", None),
        (200, '[{"businesses": []}]', "unreadable_body", None),
        *(
            (200, body, "unreadable_body", None)
            for body in ("", "null", "{}{}", "{},{}", "<html>", None)
        ),
    ]
    pages_df = make_df(
        spark, "status int, body string", [row[:2] for row in expected]
    ).selectExpr("*", "body AS raw")
    assert_same_rows(
        business_answers(pages_df).select("status", "raw", "problem", "entries.rating"),
        expected,
    )


@pytest.mark.parametrize(
    ("parse", "body", "entry", "field"),
    [
        (
            business_answers,
            '{"businesses": [%s]}',
            '{"name": "a", "location": 7}',
            "name",
        ),
        (geocode_answers, "[%s]", '{"lat": "a"}', "lat"),
        (
            video_answers,
            '{"items": [%s]}',
            '{"snippet": [], "id": {"videoId": "a"}}',
            "id.videoId",
        ),
    ],
)
def test_malformed_entries_are_isolated_and_trailing_content_is_rejected(
    spark, parse, body, entry, field
):
    # The malformed bodies are synthetic.
    expected = [
        (
            body % f'1, {entry}, "text", [{entry}], null, {entry}',
            None,
            [None, "a", None, None, None, "a"],
        ),
        (body % '{"bodies": 1}', None, [None]),
        *(
            (body % "{}" + suffix, "unreadable_body", None)
            for suffix in (
                '],"x":[1',
                "]",
                ",0]",
                "]}",
                '],"bodies":[' + body % "{}",
                ",",
                "," + body % "{}",
            )
        ),
    ]
    pages_df = make_df(spark, "body string", [row[:1] for row in expected]).selectExpr(
        "*", "200 AS status", "body AS raw"
    )
    assert_same_rows(
        parse(pages_df).select("raw", "problem", f"entries.{field}"), expected
    )


def test_geocode_hits_preserve_order_and_exclude_non_array_bodies(spark):
    bodies = [
        '[{"lat": " +12.5N", "lon": "-3"}, {"lat": "n/a"}]',
        '{"lat": "1", "lon": "1"}',
    ]
    responses_df = geocode_answers(
        make_df(spark, "status int, body string", [(200, body) for body in bodies])
    )
    assert_same_rows(
        read_geocode_hits(responses_df), [(0, 12.5, -3.0), (1, None, None)]
    )


def test_failed_write_or_validation_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_df(spark, NUMBERS_SCHEMA, [(1, "a")]))

    def fail_validation(_):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        table.replace(make_df(spark, NUMBERS_SCHEMA, [(2, "b")]), check=fail_validation)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(9).selectExpr(
                "int(id) AS n", "if(id < 8, 'c', raise_error('stopped')) AS text"
            )
        )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read(NUMBERS_SCHEMA)) == [
        (1, "a")
    ]


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, tmp_path):
    stale_writer = Table(spark, str(tmp_path))
    other_writer = Table(spark, str(tmp_path))
    other_writer.append(make_df(spark, NUMBERS_SCHEMA, [(1, "a")]))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(make_df(spark, NUMBERS_SCHEMA, [(2, "b")]))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(1, "a")]


def test_appends_accumulate_until_replace_and_labeled_writes_are_idempotent(
    spark, tmp_path
):
    def open_table():
        return Table(spark, str(tmp_path))

    df = make_df(spark, NUMBERS_SCHEMA, [(1, "a")])
    assert collect_sorted_rows(open_table().read(NUMBERS_SCHEMA)) == []
    for label in (None, None, WriteLabel("load 1/2.csv"), WriteLabel("load 1/2.csv")):
        open_table().append(df, label)
    assert collect_sorted_rows(open_table().read(NUMBERS_SCHEMA)) == [(1, "a")] * 3
    open_table().replace(
        open_table().read(NUMBERS_SCHEMA).selectExpr("n + 1 AS n", "text").distinct()
    )
    assert collect_sorted_rows(open_table().read(NUMBERS_SCHEMA)) == [(2, "a")]
    open_table().append(df.selectExpr("n", "true AS extra"))
    assert collect_sorted_rows(open_table().read()) == [(1, None, True), (2, "a", None)]


def test_partially_written_commit_falls_back_to_previous_version(spark, tmp_path):
    Table(spark, str(tmp_path)).append(make_df(spark, NUMBERS_SCHEMA, [(1, "a")]))
    (tmp_path / "_state.0.json").write_text('{"version": 2, "fold')
    Table(spark, str(tmp_path)).append(make_df(spark, NUMBERS_SCHEMA, [(2, "b")]))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_compaction_preserves_upserts_and_deletes_and_bounds_directory_count(
    spark, tmp_path
):
    def open_table():
        return UpsertTable(Table(spark, str(tmp_path)), ["n"], NUMBERS_SCHEMA)

    open_table().upsert(make_df(spark, NUMBERS_SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    table = open_table()
    previous_run_paths = set(tmp_path.iterdir())
    for i in range(30):
        table.upsert(make_df(spark, NUMBERS_SCHEMA, [(4, str(i))]))
    table.upsert(
        make_df(spark, NUMBERS_SCHEMA, [(1, None)]),
        removed_keys=make_df(spark, "n int", [(2,), (3,)]),
    )
    assert collect_sorted_rows(table.read()) == [(1, None), (4, "29")]
    table.upsert(make_df(spark, NUMBERS_SCHEMA, [(3, "back")]))
    assert collect_sorted_rows(open_table().read()) == [
        (1, None),
        (3, "back"),
        (4, "29"),
    ]
    assert collect_sorted_rows(table.read(make_df(spark, "n int", [(2,), (3,)]))) == [
        (3, "back")
    ]
    assert (
        len(table.table.folders()) == 5
        and len(list(tmp_path.glob("0*"))) == 5 + MERGED_AT_ONCE + 1
    )
    assert previous_run_paths < set(tmp_path.iterdir())


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_drop_files_round_trip(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        " a ",
        'say "hi", \\',
        '""',
        "two\nlines",
        "cr\r\nlf",
        "茶🏡",
        "#1",
        r"\N",
        "x" * 50_000,
    ]
    rows = [
        (n, at(microseconds=n), text, 2**40, None, nan, 0, "00123", text)
        for n, text in enumerate(texts)
    ] * 2
    write_listing_seed(
        make_df(spark, schemas.LISTING_FEED_SCHEMA, rows),
        str(tmp_path / "drop"),
        file_format,
    )
    assert_same_rows(
        read_listing_seed(spark, str(tmp_path / "drop"), file_format), rows
    )


def test_reads_external_csv_only_if_header_matches_schema(spark, tmp_path):
    def read_with_header(header):
        path = tmp_path / f"{len(header)}.csv"
        path.write_bytes(
            f'{header}\r\n1,2025-01-06T00:00:00Z,"",,3,2.5,,00123,page\r\n'.encode()
        )
        return collect_sorted_rows(read_listing_seed(spark, str(path), "csv"))

    header = "feed_id,received_at,address,price,beds,baths,sqft,zip,redfin_url"
    assert read_with_header(header) == [
        (1, at(), "", None, 3, 2.5, None, "00123", "page")
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_with_header(header.replace("beds", "rooms"))


def test_loads_append_and_malformed_file_adds_no_rows(spark, tmp_path):
    def load_and_count(file_name, content, load_id=""):
        (tmp_path / file_name).write_text(content)
        return load_listing_files(
            spark, str(tmp_path / file_name), str(tmp_path / "out"), "json", load_id
        ).count()

    assert load_and_count("a.json", '{"feed_id": 1}') == 1
    with pytest.raises(Exception, match="(?i)malformed"):
        load_and_count("b.json", '{"feed_id": 2}\n{"feed_id": "three"}')
    assert (
        load_and_count("a.json", '{"feed_id": 1}', "again")
        == load_and_count("a.json", '{"feed_id": 1}', "again")
        == 2
    )


def test_scan_prunes_unselected_columns(spark, awkward_dir):
    df = scan_table(
        spark, f"{awkward_dir}/places.parquet", schemas.PLACES_SCHEMA, ["id", "zip"]
    )
    assert "ReadSchema: struct<id:bigint,zip:string>" in get_physical_plan(df)


def test_lookups_push_down_filters_and_include_appended_rows(
    spark, awkward_dir, tmp_path
):
    places_df = Inputs(spark, awkward_dir)["places"]
    table = Table(spark, str(tmp_path))
    assert_same_rows(
        write_lookup_layout(places_df, table, places_df.count()), places_df
    )
    assert "PartitionFilters: [isnotnull(market_folder" in get_physical_plan(
        find_places(table, "market", "", ["id"])
    )
    assert "EqualTo(zip,01001)" in get_physical_plan(
        find_places(table, "zip", "01001", ["id"])
    )
    table.append(places_df)
    assert_same_rows(
        find_places(table, "market", "", ["id"]),
        places_df.union(places_df).filter("market = ''").select("id"),
    )


def test_partition_count_scales_with_table_size_and_lookup_scans_one_partition(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    places_df = spark.range(6400).selectExpr(
        "id", "string(id % 640) AS market", "'1' AS zip", "'Gym' AS category"
    )
    write_lookup_layout(places_df, table, 6400, folder_rows=100)
    assert len(list(tmp_path.glob("*/market_folder=*"))) == 64
    spark.sparkContext.setJobGroup("lookup", "one market")
    assert (
        len(find_places(Table(spark, str(tmp_path)), "market", "7", ["id"]).collect())
        == 10
    )
    assert 10 <= count_scanned_rows(spark, "lookup") <= 200


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    with pytest.raises(FileExistsError):
        Export(Outputs(spark, str(tmp_path)), "mine").replace(
            make_df(spark, NUMBERS_SCHEMA, []), "json", ["n"]
        )


def test_geojson_export_writes_complete_features_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    export_place_geojson(spark, awkward_dir, str(tmp_path))
    exported_df = export_place_geojson(spark, awkward_dir, str(tmp_path))
    files = (tmp_path / "place_features").rglob("part-*")
    features = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert (
        len(features)
        == exported_df.count()
        == len(query("SELECT id FROM market_places", awkward_dir))
    )
    assert all(
        list(feature) == ["type", "geometry", "properties"] for feature in features
    )
    assert all(
        len(feature["properties"]) == 12 and "isKey" in feature["properties"]
        for feature in features
    )
    assert {
        feature["geometry"] and feature["geometry"]["type"] for feature in features
    } == {"Point", None}


def test_read_tile_scans_single_partition(spark, awkward_dir, tmp_path):
    tile = (
        export_map_tiles(spark, awkward_dir, str(tmp_path))
        .orderBy("feature_count", ascending=False)
        .first()
    )
    export = Export(Outputs(spark, str(tmp_path)), "place_tiles")
    tile_df = read_tile(export, tile.zoom, tile.tile_x, tile.tile_y)
    ids = [json.loads(row.feature)["properties"]["id"] for row in tile_df.collect()]
    assert (len(ids), min(ids)) == (tile.feature_count, tile.min_id)
    assert len({Path(file).parent for file in tile_df.inputFiles()}) == 1
    assert (
        f"EqualTo(tile_x,{tile.tile_x})" in get_physical_plan(tile_df)
        and read_tile(export, 11, 700, 1999).isEmpty()
    )


def test_feature_collections_list_every_place_in_id_order(spark, data_dir):
    buttons_sql = "(SELECT category AS button FROM category_groups UNION SELECT 'all')"
    paged_sql = "(SELECT *, (row_number() OVER (PARTITION BY market ORDER BY id) + 499) // 500 AS page FROM market_places)"
    grouped_sql = f"FROM {paged_sql} JOIN {buttons_sql} ON button IN ('all', category) GROUP BY ALL"
    expected = {
        row: []
        for row in query(
            f"SELECT market, button, 1 FROM markets, {buttons_sql}", data_dir
        )
    }
    expected |= {
        row[:3]: row[3]
        for row in query(
            f"SELECT market, button, page, list(id) {grouped_sql}", data_dir
        )
    }
    actual = page_feature_collections(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        document = json.loads(row.geojson)
        assert (
            document["type"] == "FeatureCollection"
            and len(document["features"]) == row.feature_count
        )
        assert [
            feature["properties"]["id"] for feature in document["features"]
        ] == sorted(expected[row[:3]])
