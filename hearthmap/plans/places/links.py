"""Record linkage between stored places and the directory catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, expr

from hearthmap.functions.geo import is_located
from hearthmap.functions.text import is_filled, match_key
from hearthmap.operators.joins import lookup
from hearthmap.operators.nearby import nearest
from hearthmap.operators.ranking import first_per_key
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.tables import Outputs


def link_places_to_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_m: int = 200,
) -> DataFrame:
    """Backfill missing directory URLs by fuzzy matching place names to catalog businesses within ``radius_m``.

    The Levenshtein distance (``edits``) may be at most a third of the longer name's length. Candidates are ranked
    by fewest edits, then shortest distance. Returns every place that lacked a URL, with nulls where there is
    no match, and writes the matched URLs to the ``places`` table. The job is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    places = outputs.current("places", inputs["places"])
    unlinked_places = places.filter(~is_filled("yelp_url")).select(
        "id", match_key("name").alias("own_key"), "lat", "lng"
    )
    catalog = (
        inputs["businesses"]
        .filter(is_filled("url"))
        .withColumn("name_key", match_key("name"))
    )
    sites = catalog.selectExpr(
        "business_id",
        "name_key",
        "coordinates.latitude AS lat",
        "coordinates.longitude AS lng",
    )

    max_edits = expr("int(greatest(length(own_key), length(name_key)) DIV 3)")
    edits = call_function("levenshtein", "own_key", "name_key", max_edits)
    # Places with the same name and coordinates get the same match, so deduplicate them before searching.
    probe_key = ["own_key", "lat", "lng"]
    probes = (
        unlinked_places.filter(is_located() & is_filled("own_key"))
        .select(probe_key)
        .distinct()
    )
    sites = sites.filter(is_located() & is_filled("name_key"))
    candidates = nearest(
        probes,
        sites,
        probe_key,
        "business_id",
        radius_m,
        per=["name_key"],
        accept=lambda _: edits >= 0,
    )
    best_matches = first_per_key(
        candidates.withColumn("edits", edits),
        probe_key,
        ["edits", "distance_m", "business_id"],
    )
    best_matches = lookup(
        best_matches,
        catalog.selectExpr("business_id", "url AS yelp_url"),
        "business_id",
    )
    links = lookup(unlinked_places, best_matches, probe_key, "left").select(
        "id", "business_id", "edits", "distance_m", "yelp_url"
    )
    links = materialize(links)

    places_with_links = lookup(
        places, links.selectExpr("id", "yelp_url AS found").dropna(), "id", "left"
    )
    outputs.table("places").replace(
        places_with_links.withColumn("yelp_url", coalesce("found", "yelp_url")).drop(
            "found"
        )
    )
    return links
