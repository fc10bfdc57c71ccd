"""Tests for the CLI and job options."""

import pytest

from hearthmap.cli import main
from hearthmap.jobs import discover_jobs
from hearthmap.plans.maps.pages import category_map_layers, neighborhood_map
from tests.support import assert_same_rows, query


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in discover_jobs())


@pytest.mark.usefixtures("spark")
def test_cli_passes_options_to_job_and_saves_result(awkward_dir, tmp_path):
    main(
        [
            "place_cards",
            awkward_dir,
            "--area-template",
            "zip:{}",
            "--save",
            str(tmp_path / "cards"),
        ]
    )
    assert ("zip:01001",) in query(
        f"SELECT area_link FROM '{tmp_path}/cards/*.parquet'", awkward_dir
    )


def test_category_filter_disables_clustering(spark, awkward_dir):
    layer = category_map_layers(spark, awkward_dir).filter("category = 'Gym'")
    actual = neighborhood_map(spark, awkward_dir, category="Gym").select(
        "node_id", "kind", "radius", "label"
    )
    assert_same_rows(actual, layer.selectExpr("id", "'point'", "radius", "label"))


def test_map_without_page_limit_includes_all_geocoded_places_at_any_zoom(
    spark, awkward_dir
):
    nodes = neighborhood_map(spark, awkward_dir, zoom=3.7, page_places=None).select(
        "market", "node_id", "point_count"
    )
    expected_sql = "SELECT market, min(id), count(*) FROM place_cells WHERE zoom = 3 GROUP BY market, cell_x, cell_y"
    assert_same_rows(nodes, query(expected_sql, awkward_dir))
